WITH songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM delivered_songs),
loaded AS (SELECT * FROM delivered_plays WHERE layout = 'nested')
SELECT nullif(artist_id, '') AS artist_id, count(*) AS n_song_rows,
    coalesce(sum(n_facts), 0)::BIGINT AS n_fact_rows
FROM songs
LEFT JOIN (
    SELECT p.song, count(*) AS n_facts FROM loaded p JOIN loaded USING (started) GROUP BY p.song
) ON song = title
GROUP BY 1

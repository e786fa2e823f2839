WITH counted AS (
    SELECT user_id, year(moment)::INTEGER AS year, song, artist, length,
        count(*) OVER (PARTITION BY user_id, year, song) AS song_plays,
        count(*) OVER (PARTITION BY user_id, year, artist) AS artist_plays,
        min(year) OVER (PARTITION BY user_id, song) AS first_year
    FROM user_plays
)
SELECT user_id, year, count(*) AS n_plays, coalesce(sum(length) FILTER (length > 0), 0) AS seconds,
    count(DISTINCT song) AS n_titles,
    count(DISTINCT song) FILTER (year = first_year) AS n_new_titles,
    first(song ORDER BY song_plays DESC, song) FILTER (song IS NOT NULL) AS top_song,
    first(artist ORDER BY artist_plays DESC, artist) FILTER (artist IS NOT NULL) AS top_artist
FROM counted
GROUP BY user_id, year

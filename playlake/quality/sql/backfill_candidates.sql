WITH added AS (
    SELECT song_id, title, artist_id, year, duration FROM delivered_songs
    EXCEPT
    SELECT * FROM song_versions
),
gains AS (
    SELECT started,
        count(*) OVER (PARTITION BY started) AS crowd,
        (SELECT count(*) FROM added WHERE title = song) AS n_added,
        (SELECT count(*) FROM song_versions WHERE title = song) AS n_known
    FROM plays
    WHERE ts IS NOT NULL
)
SELECT year(started)::INTEGER AS year, month(started)::INTEGER AS month, count(*) AS n_plays,
    count(*) FILTER (n_known = 0) AS n_recovered, sum(n_added * crowd)::BIGINT AS n_fact_rows
FROM gains
WHERE n_added > 0
GROUP BY ALL

WITH grown AS (
    SELECT * FROM song_versions
    UNION
    SELECT song_id, title, artist_id, year, duration FROM delivered_songs
),
stored AS (
    SELECT year, month, song_id FROM songplays WHERE (year, month) <> (2020, 11)
    UNION ALL
    SELECT 2020, 11, song_id
    FROM plays p JOIN grown ON p.song = title JOIN plays same_second USING (started)
    WHERE strftime(started, '%Y-%m') = '2020-11'
)
SELECT year, month, count(*) AS n_rows, count(DISTINCT song_id) AS n_songs FROM stored GROUP BY ALL

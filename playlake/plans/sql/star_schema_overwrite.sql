WITH loaded AS (SELECT * FROM delivered_plays WHERE layout = 'nested'),
stored AS (
    SELECT 'date_dim' AS table_name, started FROM loaded
    UNION ALL
    SELECT 'songplays', started
    FROM loaded p JOIN song_versions ON p.song = title JOIN loaded same_second USING (started)
)
SELECT table_name, year(started)::INTEGER AS year, month(started)::INTEGER AS month,
    count(*) AS n_rows
FROM stored
GROUP BY ALL

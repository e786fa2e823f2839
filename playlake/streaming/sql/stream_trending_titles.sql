WITH windowed AS (
    SELECT song,
        epoch_ms(time_bucket(INTERVAL 6 HOUR, moment)) - 21600000 * unnest([0, 1, 2, 3])
            AS window_start
    FROM plays
    WHERE ts IS NOT NULL AND song IS NOT NULL
)
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, song)::INTEGER AS place,
    song, count(*) AS n_plays
FROM windowed
GROUP BY window_start, song
QUALIFY place <= 10

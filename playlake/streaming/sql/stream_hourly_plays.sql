SELECT epoch_ms(date_trunc('hour', moment)) AS window_start, level, count(*) AS n_plays,
    coalesce(sum(length) FILTER (length > 0), 0) AS seconds
FROM plays
WHERE ts IS NOT NULL
GROUP BY ALL

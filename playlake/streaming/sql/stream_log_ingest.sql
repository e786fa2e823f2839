SELECT year(make_timestamp(ts * 1000))::INTEGER AS year,
    month(make_timestamp(ts * 1000))::INTEGER AS month, page, count(*) AS n_events
FROM log_records
WHERE layout = 'nested' AND NOT malformed
GROUP BY ALL

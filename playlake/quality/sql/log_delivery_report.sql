WITH first_sent AS (SELECT * EXCLUDE (log_date), min(log_date) AS sent FROM log_events GROUP BY ALL)
SELECT *, n_rows - n_new AS n_resent
FROM (
    SELECT log_date, count(*) AS n_rows, count(*) FILTER (ts IS NULL) AS n_no_ts,
        count(*) FILTER (log_date > moment::DATE) AS n_late,
        max(log_date - moment::DATE)::INTEGER AS max_delay_days,
        (SELECT count(*) FROM first_sent WHERE sent = log_date) AS n_new
    FROM activity
    GROUP BY log_date
)

WITH spans AS (
    SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, min(location) AS place,
        count(*) OVER (PARTITION BY user_id) AS n_sessions
    FROM user_plays
    WHERE sessionid IS NOT NULL AND location IS NOT NULL
    GROUP BY user_id, sessionid
)
SELECT a.user_id, a.n_sessions, count(*) AS n_clashes,
    sum(least(a.end_ts, b.end_ts) - greatest(a.start_ts, b.start_ts))::BIGINT AS overlap_ms
FROM spans a JOIN spans b
    ON a.user_id = b.user_id AND a.place < b.place
        AND a.start_ts <= b.end_ts AND b.start_ts <= a.end_ts
GROUP BY ALL

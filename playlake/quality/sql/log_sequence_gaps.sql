WITH sessions AS (
    SELECT min(moment)::DATE AS day, max(iteminsession) + 1 AS n_sent,
        count(DISTINCT iteminsession) AS n_received
    FROM activity
    WHERE user_id IS NOT NULL AND sessionid IS NOT NULL AND iteminsession >= 0
    GROUP BY user_id, sessionid
)
SELECT day, count(*) AS n_sessions, count(*) FILTER (n_received < n_sent) AS n_incomplete,
    sum(n_received)::BIGINT AS n_received, sum(n_sent - n_received)::BIGINT AS n_lost
FROM sessions
GROUP BY day

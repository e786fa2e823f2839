WITH sessions AS (
    SELECT min(moment) AS began
    FROM user_plays
    WHERE sessionid IS NOT NULL
    GROUP BY user_id, sessionid
)
SELECT year(began)::INTEGER AS year, month(began)::INTEGER AS month, count(*) AS n_sessions
FROM sessions
GROUP BY ALL

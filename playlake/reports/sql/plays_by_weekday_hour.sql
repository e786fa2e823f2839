SELECT level, (dayofweek(started) + 1)::INTEGER AS weekday, hour(started)::INTEGER AS hour,
    count(*) AS n_plays, count(DISTINCT user_id) AS n_users,
    count(*) / sum(count(*)) OVER (PARTITION BY level) AS share
FROM plays
WHERE ts IS NOT NULL
GROUP BY 1, 2, 3

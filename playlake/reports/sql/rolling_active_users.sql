WITH listened AS (SELECT DISTINCT user_id, moment::DATE AS played FROM user_plays)
SELECT day, count(DISTINCT user_id) FILTER (played = day) AS users_1d,
    count(DISTINCT user_id) FILTER (played > day - 7) AS users_7d,
    count(DISTINCT user_id) AS users_30d
FROM (SELECT DISTINCT played AS day FROM listened)
JOIN listened ON played BETWEEN day - 29 AND day
GROUP BY day

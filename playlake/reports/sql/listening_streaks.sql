WITH days AS (
    SELECT *, day - (row_number() OVER (PARTITION BY user_id ORDER BY day))::INTEGER AS run
    FROM (SELECT DISTINCT user_id, moment::DATE AS day FROM user_plays)
)
SELECT user_id, sum(n)::BIGINT AS n_days, count(*) AS n_streaks, max(n) AS longest_days,
    first(first_day ORDER BY n DESC, first_day) AS longest_start
FROM (SELECT user_id, count(*) AS n, min(day) AS first_day FROM days GROUP BY user_id, run)
GROUP BY user_id

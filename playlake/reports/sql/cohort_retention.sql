WITH cohorts AS (
    SELECT user_id, date_trunc('month', min(moment))::DATE AS cohort,
        count(*) OVER (PARTITION BY cohort) AS cohort_size
    FROM user_plays
    GROUP BY user_id
)
SELECT cohort, date_diff('month', cohort, moment::DATE)::INTEGER AS months_since,
    count(DISTINCT user_id) AS n_users, n_users / max(cohort_size) AS retention
FROM user_plays JOIN cohorts USING (user_id)
GROUP BY 1, 2

WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY user_id) AS n
    FROM (SELECT DISTINCT user_id, song FROM plays)
    WHERE user_id IS NOT NULL AND song IS NOT NULL
    QUALIFY n >= 20
)
SELECT a.user_id AS user_a, b.user_id AS user_b, count(*) AS n_shared,
    count(*) / (a.n + b.n - count(*)) AS similarity
FROM heard a JOIN heard b ON a.song = b.song AND a.user_id < b.user_id
GROUP BY a.user_id, b.user_id, a.n, b.n
HAVING 10 * count(*) >= 3 * (a.n + b.n - count(*))

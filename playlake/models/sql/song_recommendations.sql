WITH heard AS (
    SELECT DISTINCT user_id, song FROM user_plays WHERE song IS NOT NULL AND moment < '2020-09-01'
),
listeners AS (
    SELECT user_id, (SELECT count(DISTINCT song) FROM heard) - count(*) AS n_unheard
    FROM heard
    GROUP BY user_id
)
SELECT user_id, unnest(generate_series(1, least(n_unheard, 10)))::INTEGER AS place FROM listeners

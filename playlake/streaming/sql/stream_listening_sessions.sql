WITH instants AS (
    SELECT user_id, ts, count(*) AS n, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pause
    FROM user_plays
    GROUP BY user_id, ts
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY user_id ORDER BY ts) AS spell
    FROM instants
)
SELECT user_id, min(ts) AS start_ts, max(ts) AS end_ts, sum(n)::BIGINT AS n_plays
FROM numbered
GROUP BY user_id, spell

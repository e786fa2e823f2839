WITH changes AS (
    SELECT user_id, ts, max(level) AS level
    FROM activity
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND level IS NOT NULL
    GROUP BY user_id, ts
    QUALIFY max(level) IS DISTINCT FROM lag(max(level)) OVER (PARTITION BY user_id ORDER BY ts)
)
SELECT user_id, (row_number() OVER history)::INTEGER AS version, level, ts AS valid_from,
    lead(ts) OVER history AS valid_to
FROM changes
WINDOW history AS (PARTITION BY user_id ORDER BY ts)

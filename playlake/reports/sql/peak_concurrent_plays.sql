WITH spans AS (
    SELECT ts, moment::DATE AS day, ts + 1000 * ceil(length) AS end_ts
    FROM plays
    WHERE ts IS NOT NULL AND length > 0
),
loads AS (
    SELECT instant.day, instant.ts, count(*) AS n
    FROM (SELECT DISTINCT day, ts FROM spans) instant
    JOIN spans ON spans.ts <= instant.ts AND instant.ts < spans.end_ts
    GROUP BY ALL
)
SELECT day, max(n) AS peak_plays, first(ts ORDER BY n DESC, ts) AS peak_ts FROM loads GROUP BY day

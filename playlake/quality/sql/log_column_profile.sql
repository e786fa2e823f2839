WITH cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM log_events)
    UNPIVOT INCLUDE NULLS (content FOR column_name IN (COLUMNS(*)))
),
counts AS (SELECT column_name, content, count(*) AS n FROM cells GROUP BY ALL)
SELECT column_name, coalesce(sum(n) FILTER (content IS NULL), 0)::BIGINT AS n_null,
    coalesce(sum(n) FILTER (content = ''), 0)::BIGINT AS n_empty, count(content) AS n_distinct,
    coalesce(max(n) FILTER (content IS NOT NULL), 0) AS top_count,
    (max(length(content)) FILTER (column_type = 'VARCHAR'))::INTEGER AS max_length
FROM (DESCRIBE log_events) LEFT JOIN counts USING (column_name)
GROUP BY column_name

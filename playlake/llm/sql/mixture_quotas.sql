-- Sizes and targets. Which documents are taken follows from their hashes, and is left out.
WITH sizes AS (
    SELECT doc_id, source, len(regexp_extract_all(concat(text), '[^\x20\x09-\x0D]+')) AS size
    FROM documents
),
sources AS (
    SELECT source, sum(size)::BIGINT AS source_size,
        [5, 2, 1][(row_number() OVER (ORDER BY source NULLS LAST) - 1) % 3 + 1] AS weight
    FROM sizes
    GROUP BY source
),
-- Sources run out in order of size per weight. This is the rate if all before one have run out.
rates AS (
    SELECT (3 * sum(source_size) OVER onward - 2 * sum(source_size) OVER ())
        / sum(weight) OVER onward AS rate
    FROM sources
    WINDOW onward AS (ORDER BY source_size / weight DESC)
)
SELECT doc_id, size, source_size,
    least(weight * (SELECT max(rate) FROM rates), 3 * source_size)::DOUBLE AS target
FROM sizes JOIN sources ON sizes.source IS NOT DISTINCT FROM sources.source

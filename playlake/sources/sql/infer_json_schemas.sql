WITH docs AS (
    SELECT 'songs' AS dataset, doc FROM song_documents WHERE in_place AND NOT blank
    UNION ALL
    SELECT 'logs', doc FROM log_documents WHERE layout = 'nested' AND NOT blank
),
fields AS (
    SELECT dataset, field_name, nullif(json_type(doc, '/' || field_name), 'NULL') AS kind,
        try_cast(regexp_extract(doc -> ('/' || field_name), '^-?\d+$') AS BIGINT) AS whole
    FROM (SELECT dataset, doc, unnest(json_keys(doc)) AS field_name FROM docs)
)
SELECT dataset, field_name,
    CASE WHEN count(kind) = 0 THEN 'string'
        WHEN count(whole) = count(kind) THEN 'bigint'
        WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
        WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
        WHEN bool_and(kind = 'ARRAY') THEN 'array'
        WHEN bool_and(kind = 'OBJECT') THEN 'struct'
        ELSE 'string' END AS data_type
FROM fields
GROUP BY dataset, field_name
UNION
SELECT dataset, '_corrupt_record', 'string' FROM docs WHERE doc IS NULL

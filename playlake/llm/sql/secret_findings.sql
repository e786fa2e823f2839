-- The fixed patterns' counts. Places and the lexer's own findings have no definition in SQL.
WITH matches AS (
    SELECT doc_id,
        regexp_extract_all(
            translate(concat(text), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([a-z0-9+/_.=-]+)', 2
        ) AS assigned,
        regexp_extract_all(concat(text), 'AKIA[A-Z0-9]+') AS access_keys,
        regexp_extract_all(concat(text), '[0-9a-f]+') AS hex_runs
    FROM documents
)
SELECT doc_id,
    len([found FOR found IN assigned IF length(found) >= 8]) AS n_assign,
    len([found FOR found IN access_keys IF length(found) >= 16]) AS n_access,
    len([found FOR found IN hex_runs IF length(found) >= 32]) AS n_hex
FROM matches

SELECT table_name, log_date, count(*) AS n_rows, count(*) FILTER (is_new) AS n_added
FROM (
    SELECT 'song_records' AS table_name, NULL::DATE AS log_date, false AS is_new FROM song_records
    UNION ALL
    SELECT 'log_events', log_date, false FROM log_events
    UNION ALL
    SELECT if(doc IS NULL, 'rejected_lines', 'song_records'), NULL, true
    FROM song_documents
    WHERE in_place
    UNION ALL
    SELECT 'rejected_lines', NULL, true FROM log_records WHERE layout IS NOT NULL AND malformed
    UNION ALL
    SELECT 'log_events',
        coalesce(
            try_cast(left(parse_filename(path), 10) AS DATE),
            make_timestamp(coalesce(ts, 0) * 1000)::DATE
        ),
        true
    FROM log_records
    WHERE layout IS NOT NULL AND NOT malformed
)
GROUP BY ALL

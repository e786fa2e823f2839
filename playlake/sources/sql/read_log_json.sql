SELECT * EXCLUDE (path, line_no, blank, malformed)
FROM log_records
WHERE layout IS NOT NULL AND NOT blank

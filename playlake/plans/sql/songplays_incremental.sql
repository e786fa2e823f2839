-- However the log is cut into batches, the table is that of a full build.
SELECT * FROM songplays

WITH closed AS (SELECT DISTINCT user_id FROM activity WHERE page = 'ConfirmCancel'),
listeners AS (SELECT DISTINCT user_id, firstname, lastname, gender, level FROM plays),
counts AS (
    SELECT 'users_dim' AS table_name, count(*) AS n_before, count(closed.user_id) AS n_deleted
    FROM listeners LEFT JOIN closed ON listeners.user_id = closed.user_id
    UNION ALL
    SELECT 'songplays', count(*), count(closed.user_id)
    FROM songplays LEFT JOIN closed ON songplays.user_id = closed.user_id
)
SELECT *, n_before - n_deleted AS n_after FROM counts

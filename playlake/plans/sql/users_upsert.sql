WITH latest AS (
    SELECT user_id::BIGINT AS user_id, firstname AS first_name, lastname AS last_name, gender, level
    FROM user_plays
    QUALIFY row_number() OVER (
        PARTITION BY user_id
        ORDER BY ts DESC, level DESC, lastname DESC, firstname DESC, gender DESC
    ) = 1
)
SELECT latest.*,
    CASE WHEN stored.user_id IS NULL THEN 'inserted'
        WHEN latest IS DISTINCT FROM stored THEN 'updated'
        ELSE 'unchanged' END AS change
FROM latest LEFT JOIN warehouse_users stored ON latest.user_id = stored.user_id
UNION ALL
SELECT *, 'unchanged' FROM warehouse_users ANTI JOIN latest USING (user_id)

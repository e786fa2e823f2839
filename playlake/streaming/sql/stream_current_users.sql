SELECT user_id, firstname AS first_name, lastname AS last_name, gender, level, ts AS last_ts
FROM user_plays
QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY ts DESC, level DESC, lastname DESC, firstname DESC, gender DESC
) = 1

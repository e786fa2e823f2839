WITH numbered AS (
    SELECT row_number() OVER () AS play_no, * FROM (SELECT DISTINCT * EXCLUDE (log_date) FROM plays)
)
SELECT strftime(started, '%Y-%m-%d %H:%M:%S') AS start_time, user_id, level, song_id, artist_id,
    sessionid AS session_id, location, useragent AS user_agent,
    year(started)::INTEGER AS year, month(started)::INTEGER AS month
FROM numbered
LEFT JOIN song_records ON song = title AND artist = artist_name AND song_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY play_no ORDER BY abs(duration - length) NULLS LAST, song_id, artist_id NULLS LAST
) = 1

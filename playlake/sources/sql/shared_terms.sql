-- Terms that the definitions of all queries may use.
WITH activity AS (
    SELECT *,
        CASE WHEN regexp_full_match(userid, ' *[+-]?[0-9]+ *')
            THEN try_cast(userid AS INTEGER) END AS user_id,
        make_timestamp(ts * 1000) AS moment,
        make_timestamp((ts - ts % 1000) * 1000) AS started
    FROM log_events
),
plays AS (
    SELECT * FROM activity WHERE page = 'NextSong'
),
user_plays AS (
    SELECT * FROM plays WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
song_steps AS (
    SELECT *, lead(ts) OVER in_session AS next_ts, lead(song) OVER in_session AS next_song
    FROM (SELECT DISTINCT user_id, sessionid, ts, song FROM user_plays)
    WHERE sessionid IS NOT NULL AND song IS NOT NULL
    WINDOW in_session AS (PARTITION BY user_id, sessionid ORDER BY ts, song)
),
song_versions AS (
    SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_records
),
title_artists AS (
    SELECT DISTINCT title, artist_id FROM song_records WHERE artist_id <> ''
),
matched_plays AS (
    SELECT strftime(started, '%Y-%m-%d %H:%M:%S') AS start_time, user_id, level, song_id,
        nullif(artist_id, '') AS artist_id, sessionid AS session_id, location,
        useragent AS user_agent, year(started)::INTEGER AS year, month(started)::INTEGER AS month
    FROM plays JOIN song_versions ON song = title
    WHERE ts IS NOT NULL
),
songplays AS (
    SELECT matched_plays.*
    FROM matched_plays JOIN plays ON start_time = strftime(started, '%Y-%m-%d %H:%M:%S')
),
-- In the delivered JSON, `doc` is null unless the text is one whole object.
song_documents AS (
    SELECT *,
        regexp_full_match(path, 'song_data/[^/]*/[^/]*/[^/]*/[^/]*\.json') AS in_place,
        regexp_full_match(body, '\s*') AS blank,
        CASE WHEN json_valid(body) AND regexp_matches(body, '^\s*\{') THEN body END AS doc
    FROM song_files
),
delivered_songs AS (
    SELECT doc ->> 'song_id' AS song_id,
        doc ->> 'title' AS title,
        doc ->> 'artist_id' AS artist_id,
        try_cast(regexp_extract(doc -> 'year', '^-?\d+$') AS BIGINT) AS year,
        try_cast((doc -> 'duration') || '' AS DOUBLE) AS duration,
        doc ->> 'artist_name' AS artist_name,
        doc ->> 'artist_location' AS artist_location,
        try_cast((doc -> 'artist_latitude') || '' AS DOUBLE) AS artist_latitude,
        try_cast((doc -> 'artist_longitude') || '' AS DOUBLE) AS artist_longitude,
        try_cast(regexp_extract(doc -> 'num_songs', '^-?\d+$') AS BIGINT) AS num_songs,
        CASE WHEN doc IS NULL THEN body END AS broken_text
    FROM song_documents
    WHERE in_place AND NOT blank
),
log_documents AS (
    SELECT *,
        CASE WHEN regexp_full_match(path, 'log_data/[^/]*/[^/]*/[^/]*\.json') THEN 'nested'
            WHEN regexp_full_match(path, 'log_data/[^/]*\.json') THEN 'flat' END AS layout,
        regexp_full_match(line, '\s*') AS blank,
        CASE WHEN json_valid(line) AND regexp_matches(line, '^\s*\{') THEN line END AS doc
    FROM log_lines
),
log_records AS (
    SELECT path, line_no, blank, doc IS NULL AS malformed, layout,
        try_cast(regexp_extract(doc -> 'ts', '^-?\d+$') AS BIGINT) AS ts,
        doc ->> 'userId' AS userid,
        try_cast(regexp_extract(doc -> 'sessionId', '^-?\d+$') AS BIGINT) AS sessionid,
        try_cast(regexp_extract(doc -> 'itemInSession', '^-?\d+$') AS BIGINT) AS iteminsession,
        doc ->> 'page' AS page,
        doc ->> 'song' AS song,
        doc ->> 'artist' AS artist,
        try_cast((doc -> 'length') || '' AS DOUBLE) AS length,
        doc ->> 'level' AS level,
        doc ->> 'firstName' AS firstname,
        doc ->> 'lastName' AS lastname,
        doc ->> 'gender' AS gender,
        try_cast(regexp_extract(doc -> 'registration', '^-?\d+$') AS BIGINT) AS registration,
        doc ->> 'location' AS location,
        doc ->> 'userAgent' AS useragent,
        doc ->> 'auth' AS auth,
        doc ->> 'method' AS method,
        try_cast(regexp_extract(doc -> 'status', '^-?\d+$') AS BIGINT) AS status
    FROM log_documents
),
delivered_plays AS (
    SELECT *,
        CASE WHEN regexp_full_match(userid, ' *[+-]?[0-9]+ *')
            THEN try_cast(userid AS INTEGER) END AS user_id,
        make_timestamp((ts - ts % 1000) * 1000) AS started
    FROM log_records
    WHERE page = 'NextSong'
)

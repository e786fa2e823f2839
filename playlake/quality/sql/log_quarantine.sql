SELECT path, line_no,
    CASE WHEN r.layout IS NULL THEN 'wrong_path'
        WHEN r.blank THEN 'blank'
        WHEN r.malformed THEN 'malformed'
        WHEN coalesce(r.ts, 0) <= 0 THEN 'bad_ts'
        WHEN coalesce(r.page, '') = '' THEN 'no_page'
        WHEN r.page = 'NextSong' AND user_id IS NULL THEN 'bad_user'
        WHEN r.page = 'NextSong' AND coalesce(r.song, '') = '' THEN 'no_song' END AS reason
FROM log_records r LEFT JOIN delivered_plays USING (path, line_no)
WHERE reason IS NOT NULL

SELECT user_id, sessionid AS session_id, min(ts) AS start_ts, max(ts) AS end_ts,
    count(*) AS n_events, count(*) FILTER (page = 'NextSong') AS n_plays,
    count(DISTINCT song) FILTER (page = 'NextSong') AS n_titles,
    first(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS entry_page,
    last(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS exit_page
FROM activity
WHERE user_id IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id, sessionid

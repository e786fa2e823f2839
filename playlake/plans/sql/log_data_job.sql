SELECT strftime(p.started, '%Y-%m-%d %H:%M:%S') AS start_time, p.user_id, p.level, song_id,
    nullif(artist_id, '') AS artist_id, p.sessionid AS session_id, p.location,
    p.useragent AS user_agent, year(p.started)::INTEGER AS year, month(p.started)::INTEGER AS month
FROM delivered_plays p
JOIN song_versions ON p.song = title
JOIN delivered_plays same_second USING (layout, started)
WHERE layout = 'nested'

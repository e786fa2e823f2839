SELECT song, count(*) AS n_plays, count(DISTINCT user_id) AS n_users, min(ts) AS first_ts,
    max(ts) AS last_ts
FROM plays ANTI JOIN song_records ON song = title
WHERE song IS NOT NULL
GROUP BY song

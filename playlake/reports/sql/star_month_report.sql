SELECT artist_id, level,
    (SELECT min(artist_name) FROM song_records r WHERE r.artist_id = f.artist_id) AS name,
    count(*) AS n_rows, count(DISTINCT user_id) AS n_users
FROM songplays f
WHERE year = 2020 AND month = 11
GROUP BY artist_id, level

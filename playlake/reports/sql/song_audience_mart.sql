WITH listens AS (
    SELECT DISTINCT song_id, user_id, sessionid, started
    FROM plays JOIN song_records ON song = title
    WHERE ts IS NOT NULL AND song_id IS NOT NULL
),
genders AS (SELECT user_id, min(gender) AS gender FROM plays GROUP BY user_id),
songs AS (
    SELECT song_id, min(title) AS title, min(nullif(artist_id, '')) AS artist_id
    FROM song_records
    GROUP BY song_id
),
artists AS (SELECT artist_id, min(artist_name) AS name FROM song_records GROUP BY artist_id)
SELECT year(started)::INTEGER AS year, month(started)::INTEGER AS month, song_id, gender, title,
    artist_id, name, count(*) AS n_listens, count(*) FILTER (isodow(started) >= 6) AS n_weekend,
    count(DISTINCT user_id) AS n_users
FROM listens
LEFT JOIN genders USING (user_id)
JOIN songs USING (song_id)
LEFT JOIN artists USING (artist_id)
GROUP BY ALL

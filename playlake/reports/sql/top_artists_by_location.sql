SELECT location,
    row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, artist_id)::INTEGER AS place,
    artist_id, count(*) AS n_plays, count(DISTINCT user_id) AS n_users
FROM plays JOIN title_artists ON song = title
WHERE location IS NOT NULL
GROUP BY location, artist_id
QUALIFY place <= 5

SELECT 'songs_dim' AS table_name, song_id, title, nullif(artist_id, '') AS artist_id,
    try_cast(year AS INTEGER) AS year, duration
FROM (SELECT DISTINCT song_id, title, artist_id, year, duration FROM delivered_songs)
UNION ALL BY NAME
SELECT 'artists_dim' AS table_name, artist_id, artist_name AS name, artist_location AS location,
    artist_latitude AS latitude, artist_longitude AS longitude
FROM (SELECT DISTINCT * FROM delivered_songs)

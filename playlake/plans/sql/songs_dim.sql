SELECT song_id, title, nullif(artist_id, '') AS artist_id,
    try_cast(year AS INTEGER) AS year, duration
FROM song_versions

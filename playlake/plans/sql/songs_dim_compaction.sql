SELECT try_cast(year AS INTEGER) AS year, count(*) AS n_rows,
    count(DISTINCT nullif(artist_id, '')) AS n_artists
FROM song_versions
GROUP BY ALL

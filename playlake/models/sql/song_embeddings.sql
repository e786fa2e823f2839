SELECT song, count(title) AS n_contexts
FROM (SELECT DISTINCT song FROM plays WHERE song IS NOT NULL)
LEFT JOIN (SELECT unnest([song, next_song]) AS title FROM song_steps WHERE song <> next_song)
    ON song = title
GROUP BY song

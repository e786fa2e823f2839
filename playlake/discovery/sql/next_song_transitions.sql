SELECT song,
    row_number() OVER (PARTITION BY song ORDER BY count(*) DESC, next_song)::INTEGER AS place,
    next_song, count(*) AS n_transitions,
    count(*) / sum(count(*)) OVER (PARTITION BY song) AS probability
FROM song_steps
WHERE song <> next_song
GROUP BY song, next_song
QUALIFY place <= 3

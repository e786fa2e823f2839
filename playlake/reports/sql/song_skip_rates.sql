SELECT song, count(*) AS n_plays, count(next_ts) AS n_decided,
    count(*) FILTER (next_ts - ts < 30000) AS n_skipped,
    n_skipped / nullif(n_decided, 0) AS skip_rate
FROM song_steps
GROUP BY song

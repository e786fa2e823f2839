SELECT matched_plays.*, copies
FROM matched_plays
JOIN (SELECT started, count(*) AS copies FROM plays GROUP BY started)
    ON start_time = strftime(started, '%Y-%m-%d %H:%M:%S')

SELECT strftime(started, '%Y-%m-%d %H:%M:%S') AS start_time, hour(started)::INTEGER AS hour,
    day(started)::INTEGER AS day, week(started)::INTEGER AS week, month(started)::INTEGER AS month,
    year(started)::INTEGER AS year, (dayofweek(started) + 1)::INTEGER AS weekday
FROM plays

SELECT grouping(month, level, gender, platform)::INTEGER AS rolled_up,
    month, level, gender, platform,
    count(*) AS n_plays, count(DISTINCT song) AS n_titles, count(DISTINCT user_id) AS n_users
FROM (
    SELECT *, strftime(moment, '%Y-%m') AS month,
        nullif(regexp_extract(useragent, '\(([A-Za-z]*)', 1), '') AS platform
    FROM plays
)
GROUP BY CUBE (month, level, gender, platform)
HAVING count(*) > 0

SELECT DISTINCT artist, unnest([strftime(moment, '%Y-%m'), 'all']) AS month
FROM user_plays
WHERE artist IS NOT NULL

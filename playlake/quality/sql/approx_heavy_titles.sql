SELECT song, count(*) AS plays
FROM plays
WHERE song IS NOT NULL
GROUP BY song
HAVING 1000 * count(*) >= (SELECT count(song) FROM plays)

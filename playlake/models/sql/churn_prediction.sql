SELECT user_id, user_id % 4 = 0 AS held_out, count_if(page = 'ConfirmCancel') > 0 AS cancelled
FROM (SELECT *, moment < '2020-06-01' AS early FROM activity)
WHERE user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY user_id
HAVING bool_or(early AND page = 'NextSong') AND NOT bool_or(early AND page = 'ConfirmCancel')

SELECT user_id,
    count_if(hour(moment) BETWEEN 0 AND 5) / count(*) AS night,
    count_if(hour(moment) BETWEEN 6 AND 11) / count(*) AS morning,
    count_if(hour(moment) BETWEEN 12 AND 17) / count(*) AS afternoon,
    count_if(hour(moment) BETWEEN 18 AND 23) / count(*) AS evening
FROM user_plays
GROUP BY user_id

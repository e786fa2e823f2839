WITH days AS (
    SELECT location, DATE '2020-11-03' + unnest(range(28))::INTEGER AS day
    FROM (SELECT DISTINCT location FROM plays WHERE location IS NOT NULL AND moment < '2020-11-03')
)
SELECT days.location, day, count(moment) AS actual
FROM days LEFT JOIN plays ON plays.location = days.location AND moment::DATE = day
GROUP BY ALL

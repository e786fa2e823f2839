WITH heard AS (
    SELECT *, count(DISTINCT (user_id, sessionid)) OVER () AS n,
        count(*) OVER (PARTITION BY artist) / n AS share
    FROM (SELECT DISTINCT user_id, sessionid, artist FROM plays)
    WHERE user_id IS NOT NULL AND sessionid IS NOT NULL AND artist IS NOT NULL
),
pairs AS (
    SELECT user_id, sessionid, a.n, a.artist AS artist_1, b.artist AS artist_2,
        NULL::VARCHAR AS artist_3, a.share * b.share AS chance
    FROM heard a JOIN heard b USING (user_id, sessionid)
    WHERE a.artist < b.artist
),
triples AS (
    SELECT pairs.* REPLACE (artist AS artist_3, chance * share AS chance)
    FROM pairs JOIN heard USING (user_id, sessionid)
    WHERE artist_2 < artist
)
SELECT artist_1, artist_2, artist_3, count(*) AS n_sessions, count(*) / n / chance AS lift
FROM (FROM pairs UNION ALL FROM triples)
GROUP BY artist_1, artist_2, artist_3, n, chance
HAVING count(*) >= 20

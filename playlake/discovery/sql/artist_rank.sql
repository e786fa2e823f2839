WITH RECURSIVE moves AS (
    SELECT artist, lead(artist) OVER (PARTITION BY user_id, sessionid ORDER BY ts, artist) AS target
    FROM (SELECT DISTINCT user_id, sessionid, ts, artist FROM user_plays)
    WHERE sessionid IS NOT NULL AND artist IS NOT NULL
),
edges AS (
    SELECT artist, target, count(*) / sum(count(*)) OVER (PARTITION BY artist) AS share
    FROM moves
    WHERE artist <> target
    GROUP BY artist, target
),
scores AS (
    SELECT 0 AS step, artist, 1 / count(*) OVER () AS score FROM moves GROUP BY artist
    UNION ALL
    SELECT step + 1, artist,
        (0.15 + 0.85 * sum(if(has_way_out, 0, score)) OVER ()) / count(*) OVER ()
            + 0.85 * coalesce(received, 0)
    FROM scores
    LEFT JOIN (SELECT DISTINCT artist, true AS has_way_out FROM edges) USING (artist)
    LEFT JOIN (
        SELECT target AS artist, sum(score * share) AS received
        FROM scores JOIN edges USING (artist)
        GROUP BY target
    ) USING (artist)
    WHERE step < 20
)
SELECT artist, score FROM scores WHERE step = 20

WITH heard AS (
    SELECT *, count(*) OVER (PARTITION BY song) AS n
    FROM (SELECT DISTINCT user_id, sessionid, song FROM plays)
    WHERE user_id IS NOT NULL AND sessionid IS NOT NULL AND song IS NOT NULL
),
pairs AS (
    SELECT a.song, b.song AS other_song, count(*) AS n_sessions,
        count(*) / sqrt(a.n * b.n) AS similarity
    FROM heard a JOIN heard b USING (user_id, sessionid)
    WHERE a.song <> b.song
    GROUP BY a.song, b.song, a.n, b.n
    HAVING count(*) >= 2
)
SELECT song,
    row_number() OVER (
        PARTITION BY song ORDER BY round(similarity, 9) DESC, other_song
    )::INTEGER AS place,
    other_song, n_sessions, similarity
FROM pairs
QUALIFY place <= 5

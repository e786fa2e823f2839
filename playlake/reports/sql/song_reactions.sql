WITH reactions AS (
    SELECT DISTINCT user_id, sessionid, ts, page
    FROM activity
    WHERE page IN ('Like', 'Dislike')
        AND user_id IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL
),
credited AS (
    SELECT r.page, first(p.song ORDER BY p.ts DESC, p.song DESC NULLS LAST) AS song
    FROM reactions r
    LEFT JOIN plays p ON p.user_id = r.user_id AND p.sessionid = r.sessionid AND p.ts <= r.ts
    GROUP BY r.user_id, r.sessionid, r.ts, r.page
)
SELECT song, count(*) FILTER (page = 'Like') AS n_likes,
    count(*) FILTER (page = 'Dislike') AS n_dislikes
FROM credited
GROUP BY song

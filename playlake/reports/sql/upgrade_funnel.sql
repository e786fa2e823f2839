WITH free AS (SELECT user_id, min(moment) AS t1 FROM user_plays WHERE level = 'free' GROUP BY 1),
viewed AS (
    SELECT user_id, min(moment) AS t2 FROM activity JOIN free USING (user_id)
    WHERE page = 'Upgrade' AND moment >= t1 GROUP BY 1
),
upgraded AS (
    SELECT user_id, min(moment) AS t3 FROM activity JOIN viewed USING (user_id)
    WHERE page = 'ConfirmUpgrade' AND moment >= t2 GROUP BY 1
),
paid AS (
    SELECT user_id, min(moment) AS t4 FROM plays JOIN upgraded USING (user_id)
    WHERE level = 'paid' AND moment >= t3 GROUP BY 1
)
SELECT year(t1)::INTEGER AS year, month(t1)::INTEGER AS month, count(t1) AS n_free,
    count(t2) AS n_viewed, count(t3) AS n_upgraded, count(t4) AS n_played_paid
FROM free
LEFT JOIN viewed USING (user_id)
LEFT JOIN upgraded USING (user_id)
LEFT JOIN paid USING (user_id)
GROUP BY ALL

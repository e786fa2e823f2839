WITH credited AS (
    SELECT year(moment)::INTEGER AS year, month(moment)::INTEGER AS month, artist_id,
        sum(length / n_artists) AS seconds
    FROM plays
    JOIN (SELECT *, count(*) OVER (PARTITION BY title) AS n_artists FROM title_artists)
        ON song = title
    WHERE ts IS NOT NULL AND length > 0
    GROUP BY ALL
)
SELECT *, seconds / sum(seconds) OVER (PARTITION BY year, month) AS share FROM credited

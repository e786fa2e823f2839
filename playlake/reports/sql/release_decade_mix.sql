WITH decades AS (
    SELECT title, (min(year) FILTER (year > 0) // 10 * 10)::INTEGER AS decade
    FROM song_records
    GROUP BY title
)
SELECT level, decade, count(*) AS n_plays, count(DISTINCT song) AS n_titles,
    count(*) / sum(count(*)) OVER (PARTITION BY level) AS share
FROM plays JOIN decades ON song = title
GROUP BY level, decade

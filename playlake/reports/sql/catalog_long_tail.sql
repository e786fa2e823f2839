WITH ranked AS (
    SELECT count(song) AS n,
        100 * (row_number() OVER (ORDER BY n DESC, title) - 1) // count(*) OVER () + 1 AS percent
    FROM (SELECT DISTINCT title FROM song_records WHERE title IS NOT NULL)
    LEFT JOIN plays ON song = title
    GROUP BY title
)
SELECT percent::INTEGER AS percentile, count(*) AS n_titles, sum(n)::BIGINT AS n_plays,
    sum(sum(n)) OVER (ORDER BY percent) / nullif(sum(sum(n)) OVER (), 0) AS cumulative_share
FROM ranked
GROUP BY percent

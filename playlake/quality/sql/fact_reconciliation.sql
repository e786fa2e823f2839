WITH counted AS (
    SELECT started,
        (SELECT count(*) FROM song_versions WHERE title = p.song) AS m,
        (SELECT count(*) FROM plays other WHERE other.started = p.started) AS n
    FROM plays p
)
SELECT year(started)::INTEGER AS year, month(started)::INTEGER AS month, count(*) AS n_plays,
    count(*) FILTER (m = 0) AS n_unmatched, count(*) FILTER (m > 1) AS n_ambiguous,
    count(*) FILTER (n > 1) AS n_same_second, sum(m)::BIGINT AS n_title_rows,
    sum(m * n)::BIGINT AS n_fact_rows
FROM counted
GROUP BY ALL

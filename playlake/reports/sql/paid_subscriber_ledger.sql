WITH seen AS (
    SELECT *, date_trunc('month', moment) AS first_day
    FROM activity
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
month_ends AS (
    SELECT months.first_day, user_id, count(*) FILTER (page = 'ConfirmCancel') > 0 AS closed,
        NOT closed AND coalesce(
            last(level ORDER BY ts, level) FILTER (level IS NOT NULL) = 'paid', false
        ) AS pays
    FROM (SELECT DISTINCT first_day FROM seen) months
    JOIN seen ON seen.first_day <= months.first_day
    GROUP BY months.first_day, user_id
),
moves AS (
    SELECT *, lag(pays, 1, false) OVER so_far AS paid, sum(pays::INTEGER) OVER so_far AS n_paid
    FROM month_ends
    WINDOW so_far AS (PARTITION BY user_id ORDER BY first_day)
)
SELECT year(first_day)::INTEGER AS year, month(first_day)::INTEGER AS month,
    count(*) FILTER (paid) AS n_opening,
    count(*) FILTER (pays AND NOT paid AND n_paid = 1) AS n_new,
    count(*) FILTER (pays AND NOT paid AND n_paid > 1) AS n_returned,
    count(*) FILTER (paid AND NOT pays AND NOT closed) AS n_downgraded,
    count(*) FILTER (paid AND NOT pays AND closed) AS n_cancelled,
    count(*) FILTER (pays) AS n_closing
FROM moves
GROUP BY first_day

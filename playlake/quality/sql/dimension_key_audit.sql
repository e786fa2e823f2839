WITH per_key AS (
    SELECT 'songs_dim' AS table_name, song_id IS NOT NULL AS known, count(*) AS n,
        count(*) AS variants
    FROM song_versions GROUP BY song_id
    UNION ALL
    SELECT 'artists_dim', artist_id IS NOT NULL, count(*),
        count(DISTINCT (artist_name, artist_location, artist_latitude, artist_longitude))
    FROM (SELECT DISTINCT * FROM song_records) GROUP BY artist_id
    UNION ALL
    SELECT 'users_dim', user_id IS NOT NULL, count(*), count(*)
    FROM (SELECT DISTINCT user_id, firstname, lastname, gender, level FROM plays) GROUP BY user_id
    UNION ALL
    SELECT 'date_dim', started IS NOT NULL, count(*), 1 FROM plays GROUP BY started
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS n_rows,
    coalesce(sum(n) FILTER (NOT known), 0)::BIGINT AS n_null_keys,
    count(*) FILTER (known) AS n_keys, count(*) FILTER (known AND n > 1) AS n_repeated_keys,
    count(*) FILTER (known AND variants > 1) AS n_conflicting_keys
FROM (SELECT unnest(['songs_dim', 'artists_dim', 'users_dim', 'date_dim']) AS table_name)
LEFT JOIN per_key USING (table_name)
GROUP BY table_name

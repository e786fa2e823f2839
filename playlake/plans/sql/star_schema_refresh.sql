WITH records AS (
    SELECT true AS is_old, * FROM song_records
    UNION ALL BY NAME
    SELECT false AS is_old, * EXCLUDE (broken_text) FROM delivered_songs WHERE broken_text IS NULL
),
heard AS (
    SELECT true AS is_old, * FROM plays
    UNION ALL BY NAME
    SELECT false AS is_old, * FROM delivered_plays WHERE layout IS NOT NULL
),
songs AS (
    SELECT bool_or(is_old) AS is_old, song_id, title, artist_id, year, duration
    FROM records
    GROUP BY ALL
),
stored AS (
    SELECT 'songs_dim' AS table_name, is_old FROM songs
    UNION ALL
    SELECT 'artists_dim', was_there
    FROM (SELECT bool_or(is_old) AS was_there, * EXCLUDE (is_old) FROM records GROUP BY ALL)
    UNION ALL
    SELECT 'users_dim', bool_or(is_old)
    FROM heard
    GROUP BY user_id, firstname, lastname, gender, level
    UNION ALL
    SELECT 'date_dim', is_old FROM heard
    UNION ALL
    SELECT 'songplays', p.is_old AND songs.is_old AND same_second.is_old
    FROM heard p JOIN songs ON p.song = title JOIN heard same_second USING (started)
)
SELECT table_name, count(*) FILTER (is_old) AS n_before, count(is_old) AS n_after
FROM unnest(['songs_dim', 'artists_dim', 'users_dim', 'date_dim', 'songplays']) star(table_name)
LEFT JOIN stored USING (table_name)
GROUP BY table_name

SELECT 'songs_dim' AS table_name, count(*) AS n_rows FROM song_versions
UNION ALL
SELECT 'artists_dim', count(*) FROM (SELECT DISTINCT * FROM song_records)
UNION ALL
SELECT 'users_dim', count(DISTINCT (user_id, firstname, lastname, gender, level)) FROM plays
UNION ALL
SELECT 'date_dim', count(*) FROM plays
UNION ALL
SELECT 'songplays', count(*) FROM songplays

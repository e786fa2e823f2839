WITH songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM delivered_songs),
loaded AS (SELECT * FROM delivered_plays WHERE layout = 'flat')
SELECT 'songs_dim' AS table_name, count(*) AS n_rows FROM songs
UNION ALL
SELECT 'artists_dim', count(*) FROM (SELECT DISTINCT * FROM delivered_songs)
UNION ALL
SELECT 'users_dim', count(DISTINCT (user_id, firstname, lastname, gender, level)) FROM loaded
UNION ALL
SELECT 'date_dim', count(*) FROM loaded
UNION ALL
SELECT 'songplays', count(*)
FROM loaded p JOIN songs ON p.song = title JOIN loaded same_second USING (started)

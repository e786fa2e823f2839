SELECT * EXCLUDE (broken_text) FROM delivered_songs

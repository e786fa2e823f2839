SELECT DISTINCT song_id, title, artist_id FROM song_records ANTI JOIN plays ON title = song

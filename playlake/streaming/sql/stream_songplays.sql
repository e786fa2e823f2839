SELECT * FROM matched_plays

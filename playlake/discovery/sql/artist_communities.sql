SELECT DISTINCT artist FROM plays WHERE user_id IS NOT NULL AND artist IS NOT NULL

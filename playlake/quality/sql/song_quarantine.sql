SELECT path,
    CASE WHEN NOT in_place THEN 'wrong_path'
        WHEN doc IS NULL THEN 'malformed'
        WHEN coalesce(doc ->> 'song_id', '') = '' THEN 'no_song_id'
        WHEN coalesce(doc ->> 'title', '') = '' THEN 'no_title'
        WHEN coalesce(doc ->> 'artist_id', '') = '' THEN 'no_artist_id'
        WHEN coalesce(try_cast((doc -> 'duration') || '' AS DOUBLE), 0) <= 0 THEN 'bad_duration'
        WHEN abs(try_cast((doc -> 'artist_latitude') || '' AS DOUBLE)) <= 90
            AND abs(try_cast((doc -> 'artist_longitude') || '' AS DOUBLE)) <= 180 THEN NULL
        WHEN coalesce(doc ->> 'artist_latitude', doc ->> 'artist_longitude') IS NOT NULL
            THEN 'bad_position' END AS reason
FROM song_documents
WHERE reason IS NOT NULL

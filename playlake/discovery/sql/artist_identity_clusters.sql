WITH RECURSIVE names AS (
    SELECT DISTINCT artist_id, regexp_replace(trim(lower(artist_name), ' '), ' +', ' ', 'g') AS name
    FROM song_records
    WHERE artist_id <> ''
),
links AS (
    SELECT a.artist_id AS other, b.artist_id AS further
    FROM names a JOIN names b USING (name)
    WHERE name <> ''
),
reachable AS (
    SELECT artist_id, artist_id AS other FROM names
    UNION
    SELECT artist_id, further FROM reachable JOIN links USING (other)
)
SELECT artist_id, min(other) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY 1

WITH homes AS (
    SELECT artist_id, radians(artist_latitude) AS lat, radians(artist_longitude) AS lon
    FROM song_records
    WHERE artist_id <> '' AND abs(artist_latitude) <= 90 AND abs(artist_longitude) <= 180
    QUALIFY row_number() OVER (
        PARTITION BY artist_id ORDER BY artist_latitude, artist_longitude
    ) = 1
),
pairs AS (
    SELECT a.artist_id, b.artist_id AS neighbour_id,
        sin((b.lat - a.lat) / 2) ^ 2
            + cos(a.lat) * cos(b.lat) * sin((b.lon - a.lon) / 2) ^ 2 AS haversine,
        round(2 * 6371000 * asin(sqrt(least(haversine, 1))))::BIGINT AS distance_m
    FROM homes a JOIN homes b ON a.artist_id <> b.artist_id
)
SELECT artist_id,
    row_number() OVER (PARTITION BY artist_id ORDER BY distance_m, neighbour_id)::INTEGER AS place,
    neighbour_id, distance_m
FROM pairs
WHERE distance_m <= 100000
QUALIFY place <= 5

WITH kept AS (
    SELECT * FROM (
        SELECT false AS delivered, * FROM song_versions
        UNION ALL
        SELECT true, song_id, title, artist_id, year, duration FROM delivered_songs
    )
    WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY delivered, song_id
        ORDER BY year DESC, duration DESC, title DESC, artist_id DESC
    ) = 1
),
stored AS (SELECT * EXCLUDE (delivered) FROM kept WHERE NOT delivered),
latest AS (SELECT * EXCLUDE (delivered) FROM kept WHERE delivered)
SELECT latest.*,
    CASE WHEN stored.song_id IS NULL THEN 'inserted'
        WHEN latest IS DISTINCT FROM stored THEN 'updated'
        ELSE 'unchanged' END AS change
FROM latest LEFT JOIN stored ON latest.song_id = stored.song_id
UNION ALL
SELECT *, 'unchanged' FROM stored ANTI JOIN latest USING (song_id)

WITH unmatched AS (
    SELECT song, artist, count(*) AS n_plays
    FROM plays ANTI JOIN song_records ON song = title
    WHERE song IS NOT NULL
    GROUP BY song, artist
),
pairs AS (
    SELECT song, artist, song_id, title, n_plays,
        regexp_extract_all(regexp_replace(trim(lower(song), ' '), ' +', ' ', 'g'), '(?s).') AS a,
        regexp_extract_all(regexp_replace(trim(lower(title), ' '), ' +', ' ', 'g'), '(?s).') AS b,
        list_distinct(a || b) AS alphabet
    FROM unmatched JOIN song_records
        ON regexp_replace(trim(lower(artist), ' '), ' +', ' ', 'g')
            = regexp_replace(trim(lower(artist_name), ' '), ' +', ' ', 'g')
    WHERE song_id IS NOT NULL AND title IS NOT NULL
),
-- DuckDB counts edits in bytes, so each pair is first respelt with one byte per code point.
measured AS (
    SELECT song, artist, song_id, title,
        levenshtein(
            array_to_string([chr(list_position(alphabet, c)) FOR c IN a], ''),
            array_to_string([chr(list_position(alphabet, c)) FOR c IN b], '')
        )::INTEGER AS edits,
        n_plays
    FROM pairs
)
SELECT * FROM measured
WHERE edits <= 2
QUALIFY row_number() OVER (PARTITION BY song, artist ORDER BY edits, song_id, title) = 1

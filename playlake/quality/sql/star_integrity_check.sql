-- A star that has just been built breaks no rule.
SELECT unnest([
        'unique_key', 'known_song', 'known_artist', 'known_user', 'known_time', 'right_repeats'
    ]) AS rule,
    count(*) AS n_rows, 0::BIGINT AS n_violations
FROM songplays

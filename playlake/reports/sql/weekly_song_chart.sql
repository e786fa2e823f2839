WITH chart AS (
    SELECT date_trunc('week', moment)::DATE AS week_start, song_id, count(*) AS n_plays,
        row_number() OVER (PARTITION BY week_start ORDER BY n_plays DESC, song_id)::INTEGER AS place
    FROM plays JOIN (SELECT DISTINCT title, song_id FROM song_records) ON song = title
    WHERE ts IS NOT NULL AND song_id IS NOT NULL
    GROUP BY week_start, song_id
    QUALIFY place <= 20
)
SELECT this.week_start, this.place, this.song_id, this.n_plays, prior.place AS previous_place,
    count(*) OVER (PARTITION BY this.song_id ORDER BY this.week_start) AS weeks_on_chart
FROM chart this
LEFT JOIN chart prior ON prior.song_id = this.song_id AND prior.week_start = this.week_start - 7

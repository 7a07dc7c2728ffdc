WITH plays AS (
    SELECT DISTINCT ts, user_id, level, song, artist, session_id, location, user_agent
    FROM listen_log
    WHERE page = 'NextSong'
),
tracks AS (
    SELECT date_trunc('week', epoch_ms(ts))::DATE AS week_start, song, artist, count(*) AS plays,
           count(DISTINCT nullif(user_id, '')) AS listeners
    FROM plays
    WHERE ts IS NOT NULL AND song <> '' AND artist <> ''
    GROUP BY ALL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY week_start ORDER BY plays DESC, listeners DESC, song, artist
    )::INT AS position
    FROM tracks
)
SELECT this.week_start, this.position, this.song, this.artist, this.plays, this.listeners,
       earlier.position AS previous_position
FROM ranked this
LEFT JOIN ranked earlier
  ON earlier.week_start = this.week_start - 7
 AND earlier.song = this.song AND earlier.artist = this.artist
WHERE this.position <= 20

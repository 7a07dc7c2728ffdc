WITH plays AS (
    SELECT ts, user_id, level, song, artist, session_id, location, user_agent, max(length) AS length
    FROM listen_log
    WHERE page = 'NextSong'
    GROUP BY ALL
),
monthly AS (
    SELECT artist, date_trunc('month', epoch_ms(ts))::DATE AS month_start, count(*) AS plays,
           count(DISTINCT nullif(user_id, '')) AS listeners, sum(length) AS seconds
    FROM plays
    WHERE ts IS NOT NULL AND artist <> '' AND length > 0
    GROUP BY ALL
)
SELECT this.*, this.seconds / sum(this.seconds) OVER (PARTITION BY this.month_start) AS share,
       this.plays - coalesce(earlier.plays, 0) AS plays_change
FROM monthly this
LEFT JOIN monthly earlier
  ON earlier.artist = this.artist AND earlier.month_start = this.month_start - INTERVAL 1 MONTH

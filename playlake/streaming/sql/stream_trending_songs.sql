WITH plays AS (
    SELECT DISTINCT ts, user_id, level, song, artist, session_id, location, user_agent
    FROM listen_log
    WHERE page = 'NextSong' AND file_date - epoch_ms(ts)::DATE BETWEEN 0 AND 3
),
periods AS (
    SELECT song,
           time_bucket(INTERVAL 6 HOUR, epoch_ms(ts)) - to_hours(unnest([0, 6, 12, 18]))
               AS period_start
    FROM plays
    WHERE song <> ''
)
SELECT period_start,
       row_number() OVER (PARTITION BY period_start ORDER BY count(*) DESC, song)::INT AS position,
       song, count(*) AS plays
FROM periods
GROUP BY period_start, song
QUALIFY position <= 5

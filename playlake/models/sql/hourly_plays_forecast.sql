WITH plays AS (
    SELECT DISTINCT ts, user_id, level, song, artist, session_id, location, user_agent
    FROM listen_log
    WHERE page = 'NextSong'
)
SELECT hour_start, count(ts) AS actual_plays
FROM range(TIMESTAMP '2019-01-21', TIMESTAMP '2019-01-28', INTERVAL 1 HOUR) hours(hour_start)
LEFT JOIN plays ON date_trunc('hour', epoch_ms(ts)) = hour_start
GROUP BY hour_start

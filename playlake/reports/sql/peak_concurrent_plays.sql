WITH plays AS (
    SELECT ts, user_id, level, song, artist, session_id, location, user_agent, max(length) AS length
    FROM listen_log
    WHERE page = 'NextSong'
    GROUP BY ALL
),
spans AS (
    SELECT ts AS began, ts + floor(length)::BIGINT * 1000 AS ended
    FROM plays
    WHERE ts IS NOT NULL AND length BETWEEN 1 AND 86400
),
changes AS (
    SELECT epoch_ms(began) AS instant, 1 AS change FROM spans
    UNION ALL SELECT epoch_ms(ended), -1 FROM spans
    UNION ALL
    SELECT unnest(range(date_trunc('hour', epoch_ms(began)), epoch_ms(ended), INTERVAL 1 HOUR)), 0
    FROM spans
),
levels AS (SELECT instant, sum(change) OVER (ORDER BY instant)::BIGINT AS running FROM changes)
SELECT date_trunc('hour', instant) AS hour_start, max(running) AS peak_plays,
       first(instant ORDER BY running DESC, instant) AS peak_at
FROM levels
WHERE running > 0
GROUP BY ALL

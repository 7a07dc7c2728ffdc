WITH plays AS (
    SELECT DISTINCT ts, user_id, level, song, artist, session_id, location, user_agent
    FROM listen_log
    WHERE page = 'NextSong'
),
hours AS (SELECT (n // 24 + 1)::INT AS weekday, (n % 24)::INT AS hour FROM range(168) slots(n))
SELECT weekday, hour, count(ts) AS plays, count(*) FILTER (level = 'free') AS free_plays,
       count(*) FILTER (level = 'paid') AS paid_plays,
       count(DISTINCT nullif(user_id, '')) AS listeners
FROM hours LEFT JOIN plays ON weekday = dayofweek(epoch_ms(ts)) + 1 AND hour = hour(epoch_ms(ts))
GROUP BY ALL

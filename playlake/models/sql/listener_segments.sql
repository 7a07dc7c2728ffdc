WITH starts AS (
    SELECT DISTINCT user_id, ts, hour(epoch_ms(ts)) // 6 AS part
    FROM listen_log
    WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id <> ''
)
SELECT user_id, avg((part = 0)::INT) AS night, avg((part = 1)::INT) AS morning,
       avg((part = 2)::INT) AS afternoon, avg((part = 3)::INT) AS evening
FROM starts
GROUP BY user_id

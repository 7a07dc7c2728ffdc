WITH events AS (
    SELECT DISTINCT * EXCLUDE (file_date)
    FROM listen_log
    WHERE file_date - epoch_ms(ts)::DATE BETWEEN 0 AND 3
)
SELECT date_trunc('hour', epoch_ms(ts)) AS hour_start, level, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS plays, count(*) FILTER (status >= 400) AS errors,
       count(DISTINCT nullif(user_id, '')) AS users
FROM events
GROUP BY ALL

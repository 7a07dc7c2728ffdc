WITH used AS (
    SELECT artist, unnest([strftime(epoch_ms(ts), '%Y-%m'), 'all']) AS period
    FROM listen_log
    WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id <> '' AND artist <> ''
)
SELECT artist, period, count(*) AS log_rows FROM used GROUP BY ALL

SELECT year(epoch_ms(ts))::INT AS year, month(epoch_ms(ts))::INT AS month, count(*) AS row_count,
       count(DISTINCT ts) AS distinct_times, epoch_ms(min(ts)) AS first_time,
       epoch_ms(max(ts)) AS last_time
FROM listen_log
WHERE page = 'NextSong'
GROUP BY ALL

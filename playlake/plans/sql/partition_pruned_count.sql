SELECT year(epoch_ms(ts))::INT AS year, month(epoch_ms(ts))::INT AS month, count(*) AS row_count
FROM listen_log
WHERE page = 'NextSong' AND year(epoch_ms(ts)) = 2018
GROUP BY ALL

SELECT year(epoch_ms(ts))::INT AS year, month(epoch_ms(ts))::INT AS month,
       day(epoch_ms(ts))::INT AS day, count(*) AS row_count
FROM listen_log
WHERE page = 'NextSong'
  AND (file_date < DATE '2018-12-03' OR strftime(epoch_ms(ts), '%Y-%m') = '2018-11')
GROUP BY ALL

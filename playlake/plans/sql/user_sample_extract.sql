SELECT user_id, count(*) AS log_rows,
       count(*) FILTER (page = 'NextSong' AND song IN (SELECT title FROM song_catalog))
           AS matched_rows
FROM listen_log
WHERE user_id <> ''
GROUP BY user_id

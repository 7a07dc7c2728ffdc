WITH events AS (SELECT DISTINCT * EXCLUDE (file_date) FROM listen_log)
SELECT user_id, session_id, epoch_ms(min(ts)) AS started, epoch_ms(max(ts)) AS ended,
       max(ts) - min(ts) AS duration_ms, count(*) AS events,
       count(*) FILTER (page = 'NextSong') AS plays, count(*) FILTER (status >= 400) AS errors,
       count(DISTINCT artist) FILTER (page = 'NextSong') AS artists,
       first(page ORDER BY ts, item_in_session NULLS FIRST, page NULLS FIRST) AS entry_page,
       last(page ORDER BY ts, item_in_session NULLS FIRST, page NULLS FIRST) AS exit_page
FROM events
WHERE ts IS NOT NULL AND session_id IS NOT NULL AND user_id <> ''
GROUP BY ALL

WITH plays AS (
    SELECT ts, user_id, level, song, artist, session_id, location, user_agent, count(*) AS copies
    FROM listen_log
    WHERE page = 'NextSong'
    GROUP BY ALL
),
matched AS (SELECT *, (SELECT count(*) FROM song_catalog WHERE title = song) AS records FROM plays)
SELECT epoch_ms(ts)::DATE AS day, sum(copies)::BIGINT AS log_rows, count(*) AS plays,
       count(*) FILTER (records = 0) AS unmatched, count(*) FILTER (records = 1) AS matched_once,
       count(*) FILTER (records > 1) AS multiplied, sum(records)::BIGINT AS fact_rows,
       count(*) FILTER (records > 0) / count(*) AS match_rate
FROM matched
GROUP BY ALL

WITH plays AS (
    SELECT ts, user_id, level, song, artist, session_id, location, user_agent,
           min(file_date) AS first_file_date
    FROM listen_log
    WHERE page = 'NextSong'
    GROUP BY ALL
),
fact AS (SELECT * FROM plays JOIN song_catalog ON title = song)
SELECT epoch_ms(ts) AS start_time, user_id, level, song_id, artist_id, session_id, location,
       year(start_time)::INT AS year, month(start_time)::INT AS month, user_agent, first_file_date
FROM fact

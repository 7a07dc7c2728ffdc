WITH plays AS (
    SELECT DISTINCT ts, user_id, level, song, artist, session_id, location, user_agent
    FROM listen_log
    WHERE page = 'NextSong'
),
fact AS (SELECT * FROM plays JOIN song_catalog ON title = song AND artist_name = artist)
SELECT epoch_ms(ts) AS start_time, user_id, level, song_id, artist_id, session_id, location,
       year(start_time)::INT AS year, month(start_time)::INT AS month, user_agent
FROM fact

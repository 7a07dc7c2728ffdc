WITH plays AS (
    SELECT DISTINCT ts, user_id, level, song, artist, session_id, location, user_agent
    FROM listen_log
    WHERE page = 'NextSong'
),
fact AS (SELECT * FROM plays JOIN song_catalog ON title = song)
SELECT song_id, count(*) AS plays FROM fact WHERE year(epoch_ms(ts)) = 2018 GROUP BY ALL

WITH users AS (
    SELECT DISTINCT user_id, first_name, last_name, gender, level
    FROM listen_log
    WHERE page = 'NextSong'
),
plays AS (
    SELECT DISTINCT ts, user_id, level, song, artist, session_id, location, user_agent
    FROM listen_log
    WHERE page = 'NextSong' AND year(epoch_ms(ts)) = 2018
),
fact AS (SELECT song_id, level FROM plays JOIN song_catalog ON title = song)
SELECT 'users' AS report, NULL::VARCHAR AS song_id, level, gender, count(*) AS row_count
FROM users
GROUP BY level, gender
UNION ALL SELECT 'songs', song_id, NULL, NULL, count(*) FROM fact GROUP BY song_id
UNION ALL SELECT 'song_levels', song_id, level, NULL, count(*) FROM fact GROUP BY song_id, level

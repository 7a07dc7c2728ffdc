WITH inactive AS (
    SELECT user_id, true AS erased
    FROM listen_log
    WHERE user_id <> ''
    GROUP BY user_id
    HAVING NOT coalesce(max(ts) >= epoch_ms(TIMESTAMP '2018-12-01'), false)
),
users AS (
    SELECT DISTINCT user_id, first_name, last_name, gender, level
    FROM listen_log
    WHERE page = 'NextSong'
),
plays AS (
    SELECT DISTINCT ts, user_id, level, song, artist, session_id, location, user_agent
    FROM listen_log
    WHERE page = 'NextSong'
)
SELECT 'users' AS table_name, * FROM users ANTI JOIN inactive USING (user_id)
UNION ALL BY NAME
SELECT 'songplays' AS table_name, if(erased, NULL, user_id) AS user_id, level,
       epoch_ms(ts) AS start_time, song_id, artist_id, if(erased, NULL, session_id) AS session_id,
       if(erased, NULL, location) AS location, if(erased, NULL, user_agent) AS user_agent
FROM plays JOIN song_catalog ON title = song LEFT JOIN inactive USING (user_id)

WITH plays AS (
    SELECT DISTINCT ts, user_id, level, song, artist, session_id, location, user_agent
    FROM listen_log
    WHERE page = 'NextSong'
),
waiting AS (SELECT * FROM plays ANTI JOIN song_catalog ON title = song),
delivered AS (
    SELECT title, song_id, artist_id, make_timestamp(epoch_us(min(delivered_at))) AS matched_at
    FROM catalog_updates
    GROUP BY ALL
)
SELECT epoch_ms(ts) AS start_time, user_id, level, session_id, song, song_id, artist_id, matched_at
FROM waiting JOIN delivered ON title = song

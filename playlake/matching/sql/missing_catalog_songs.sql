WITH plays AS (
    SELECT DISTINCT ts, user_id, level, song, artist, session_id, location, user_agent
    FROM listen_log
    WHERE page = 'NextSong'
)
SELECT song, artist, count(*) AS plays, count(DISTINCT nullif(user_id, '')) AS listeners,
       epoch_ms(min(ts)) AS first_played, epoch_ms(max(ts)) AS last_played,
       EXISTS (SELECT 1 FROM song_catalog WHERE artist_name = artist) AS artist_known
FROM plays ANTI JOIN song_catalog ON title = song
WHERE song <> ''
GROUP BY song, artist

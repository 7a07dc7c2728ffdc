WITH plays AS (
    SELECT DISTINCT ts, user_id, level, song, artist, session_id, location, user_agent
    FROM listen_log
    WHERE page = 'NextSong'
)
SELECT CASE WHEN year BETWEEN 1900 AND 2100 THEN year // 10 * 10 END AS decade,
       count(DISTINCT song_id) AS songs,
       count(DISTINCT song_id) FILTER (song IS NOT NULL) AS played_songs, count(song) AS plays,
       count(*) FILTER (level = 'free') AS free_plays, count(*) FILTER (level = 'paid') AS paid_plays
FROM song_catalog LEFT JOIN plays ON title = song
GROUP BY ALL

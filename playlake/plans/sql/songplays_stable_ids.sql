WITH plays AS (
    SELECT DISTINCT ts, user_id, level, song, artist, session_id, location, user_agent
    FROM listen_log
    WHERE page = 'NextSong'
),
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog)
SELECT plays.*, song_id, artist_id, year AS release_year, duration
FROM plays JOIN songs ON title = song

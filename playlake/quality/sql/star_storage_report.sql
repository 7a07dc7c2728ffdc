WITH played AS (SELECT * FROM listen_log WHERE page = 'NextSong'),
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog),
artists AS (SELECT DISTINCT COLUMNS('artist_.*') FROM song_catalog),
users AS (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM played),
plays AS (
    SELECT DISTINCT ts, user_id, level, song, artist, session_id, location, user_agent FROM played
)
SELECT 'songs' AS table_name, count(*) AS row_count,
       count(DISTINCT (year, nullif(artist_id, ''))) AS folders
FROM songs
UNION ALL SELECT 'artists', count(*), least(count(*), 1) FROM artists
UNION ALL SELECT 'users', count(*), least(count(*), 1) FROM users
UNION ALL SELECT 'time', count(*), count(DISTINCT [strftime(epoch_ms(ts), '%Y-%m')]) FROM played
UNION ALL SELECT 'songplays', count(*), count(DISTINCT [strftime(epoch_ms(ts), '%Y-%m')])
FROM plays JOIN song_catalog ON title = song

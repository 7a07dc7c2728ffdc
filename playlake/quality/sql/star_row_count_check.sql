WITH songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog),
artists AS (
    SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
           artist_latitude AS latitude, artist_longitude AS longitude
    FROM song_catalog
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
),
fact AS (SELECT * FROM plays JOIN song_catalog ON title = song),
times AS (SELECT ts FROM listen_log WHERE page = 'NextSong')
SELECT 'songs' AS table_name, 'all' AS scope, count(*) AS row_count FROM songs
UNION ALL SELECT 'artists', 'all', count(*) FROM artists
UNION ALL SELECT 'users', 'all', count(*) FROM users
UNION ALL SELECT 'time', 'all', count(*) FROM times
UNION ALL SELECT 'songplays', 'all', count(*) FROM fact
UNION ALL SELECT 'songs', '1994', count(*) FROM songs WHERE year = 1994
UNION ALL SELECT 'time', '2018', count(*) FROM times WHERE year(epoch_ms(ts)) = 2018
UNION ALL SELECT 'songplays', '2018', count(*) FROM fact WHERE year(epoch_ms(ts)) = 2018
UNION ALL SELECT 'songplays', '2018-11', count(*) FROM fact
          WHERE strftime(epoch_ms(ts), '%Y-%m') = '2018-11'

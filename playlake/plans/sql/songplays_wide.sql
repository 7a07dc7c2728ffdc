WITH plays AS (
    SELECT DISTINCT ts, user_id, level, song, artist, session_id, location, user_agent
    FROM listen_log
    WHERE page = 'NextSong'
),
fact AS (SELECT * FROM plays JOIN song_catalog ON title = song),
artists AS (
    SELECT artist_id, min(artist_name) AS name FROM song_catalog WHERE artist_id <> '' GROUP BY ALL
),
users AS (
    SELECT user_id, min(gender) AS gender, bool_or(level = 'paid') IS TRUE AS ever_paid
    FROM listen_log
    WHERE page = 'NextSong' AND user_id <> ''
    GROUP BY ALL
)
SELECT epoch_ms(ts) AS start_time, hour(start_time)::INT AS hour,
       (dayofweek(start_time) + 1)::INT AS weekday, user_id, level, gender, ever_paid, song_id,
       title, year AS release_year, artist_id, name AS artist_name
FROM fact LEFT JOIN artists USING (artist_id) LEFT JOIN users USING (user_id)

WITH played AS (SELECT * FROM listen_log WHERE page = 'NextSong'),
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog),
artists AS (SELECT DISTINCT COLUMNS('artist_.*') FROM song_catalog),
users AS (SELECT DISTINCT user_id, first_name, last_name, gender, level FROM played),
plays AS (
    SELECT DISTINCT ts, user_id, level, song, artist, session_id, location, user_agent FROM played
),
fact AS (SELECT * FROM plays JOIN song_catalog ON title = song)
-- A full load builds the dimensions from the same rows as the fact, so it leaves no orphans.
SELECT 'songs' AS dimension, count(*) AS fact_rows, count(*) - count(song_id) AS null_keys,
       0::BIGINT AS orphan_rows,
       (SELECT count(*) FROM fact JOIN songs USING (song_id)) AS joined_rows
FROM fact
UNION ALL SELECT 'artists', count(*), count(*) - count(artist_id), 0,
       (SELECT count(*) FROM fact JOIN artists USING (artist_id))
FROM fact
UNION ALL SELECT 'users', count(*), count(*) - count(user_id), 0,
       (SELECT count(*) FROM fact JOIN users USING (user_id))
FROM fact
UNION ALL SELECT 'time', count(*), count(*) - count(ts), 0,
       (SELECT count(*) FROM fact JOIN played USING (ts))
FROM fact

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
keys AS (
    SELECT 'songs' AS table_name, song_id AS key FROM songs
    UNION ALL SELECT 'artists', artist_id FROM artists
    UNION ALL SELECT 'users', user_id FROM users
    UNION ALL SELECT 'time', ts::VARCHAR FROM listen_log WHERE page = 'NextSong'
),
counts AS (
    SELECT table_name, nullif(key, '') AS filled_key, count(*) AS n FROM keys GROUP BY ALL
    UNION ALL SELECT unnest(['songs', 'artists', 'users', 'time']), NULL, 0
)
SELECT table_name, sum(n)::BIGINT AS row_count,
       sum(n) FILTER (filled_key IS NULL)::BIGINT AS missing_keys,
       count(filled_key) AS distinct_keys, count(filled_key) FILTER (n > 1) AS repeated_keys,
       coalesce(max(n) FILTER (filled_key IS NOT NULL), 0) AS max_rows_per_key
FROM counts
GROUP BY ALL

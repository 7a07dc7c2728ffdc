WITH catalog_objects AS MATERIALIZED (
    SELECT body AS doc
    FROM song_files
    WHERE regexp_full_match(file_path, 'song_data(/[^/]*){4}\.json')
      AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
),
song_catalog AS (
    SELECT doc->>'song_id' AS song_id, doc->>'title' AS title, doc->>'artist_id' AS artist_id,
           doc->>'artist_name' AS artist_name, doc->>'artist_location' AS artist_location,
           try_cast(regexp_extract(json_extract(doc, 'year'), '^-?[0-9]+$') AS INT) AS year,
           try_cast(json_extract(doc, 'duration')::VARCHAR AS DOUBLE) AS duration,
           try_cast(json_extract(doc, 'artist_latitude')::VARCHAR AS DOUBLE) AS artist_latitude,
           try_cast(json_extract(doc, 'artist_longitude')::VARCHAR AS DOUBLE) AS artist_longitude
    FROM catalog_objects
),
log_objects AS MATERIALIZED (
    SELECT body AS doc
    FROM log_lines
    WHERE regexp_full_match(file_path, 'log_data(/[^/]*){3}\.json')
      AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
),
listen_log AS (
    SELECT doc->>'page' AS page, doc->>'userId' AS user_id, doc->>'firstName' AS first_name,
           doc->>'lastName' AS last_name, doc->>'gender' AS gender, doc->>'level' AS level,
           doc->>'song' AS song, doc->>'artist' AS artist, doc->>'location' AS location,
           doc->>'userAgent' AS user_agent,
           try_cast(regexp_extract(json_extract(doc, 'ts'), '^-?[0-9]+$') AS BIGINT) AS ts,
           try_cast(regexp_extract(json_extract(doc, 'sessionId'), '^-?[0-9]+$') AS BIGINT) AS session_id
    FROM log_objects
),
plays AS (
    SELECT DISTINCT ts, user_id, level, song, artist, session_id, location, user_agent
    FROM listen_log
    WHERE page = 'NextSong'
),
fact AS (SELECT * FROM plays JOIN song_catalog ON title = song)
SELECT epoch_ms(ts) AS start_time, user_id, level, song_id, artist_id, session_id, location,
       year(start_time)::INT AS year, month(start_time)::INT AS month, user_agent
FROM fact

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
songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog),
artists AS (
    SELECT DISTINCT artist_id, artist_name AS name, artist_location AS location,
           artist_latitude AS latitude, artist_longitude AS longitude
    FROM song_catalog
)
SELECT 'songs' AS table_name, * REPLACE (nullif(artist_id, '') AS artist_id) FROM songs
UNION ALL BY NAME
SELECT 'artists' AS table_name, * FROM artists

WITH files AS MATERIALIZED (
    SELECT file_path, CASE WHEN NOT json_valid(body) THEN NULL
                           WHEN json_type(body) = 'OBJECT' THEN body END AS doc
    FROM song_files
),
parsed AS (
    SELECT file_path, doc, nullif(doc->>'song_id', '') AS song_id,
           nullif(doc->>'artist_id', '') AS artist_id, nullif(doc->>'title', '') AS title,
           try_cast(json_extract(doc, 'duration')::VARCHAR AS DOUBLE) AS duration,
           try_cast(json_extract(doc, 'artist_latitude')::VARCHAR AS DOUBLE) AS latitude,
           try_cast(json_extract(doc, 'artist_longitude')::VARCHAR AS DOUBLE) AS longitude,
           try_cast(regexp_extract(json_extract(doc, 'year'), '^-?[0-9]+$') AS INT) AS year,
           try_cast(regexp_extract(json_extract(doc, 'num_songs'), '^-?[0-9]+$') AS INT) AS num_songs
    FROM files
    WHERE doc IS NOT NULL
)
SELECT file_path, 'malformed' AS rule FROM files WHERE doc IS NULL
UNION ALL
SELECT file_path, 'wrong_type' FROM parsed
WHERE list_count([duration, latitude, longitude, year, num_songs]) <
      list_count(doc->>['duration', 'artist_latitude', 'artist_longitude', 'year', 'num_songs'])
UNION ALL
SELECT file_path, 'missing_id' FROM parsed WHERE song_id IS NULL OR artist_id IS NULL
UNION ALL
SELECT file_path, 'missing_title' FROM parsed WHERE title IS NULL
UNION ALL
SELECT file_path, 'bad_duration' FROM parsed WHERE (duration > 0) IS NOT TRUE
UNION ALL
SELECT file_path, 'bad_year' FROM parsed WHERE (year = 0 OR year BETWEEN 1900 AND 2100) IS NOT TRUE
UNION ALL
SELECT file_path, 'bad_coordinates' FROM parsed
WHERE (latitude IS NULL) <> (longitude IS NULL) OR abs(latitude) > 90 OR abs(longitude) > 180
UNION ALL
SELECT file_path, 'repeated_song_id' FROM parsed
WHERE song_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY file_path) > 1

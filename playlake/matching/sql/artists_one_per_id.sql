WITH records AS (SELECT DISTINCT * FROM song_catalog WHERE artist_id <> ''),
names AS (
    SELECT artist_id, artist_name AS name FROM records WHERE artist_name <> '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, name) = 1
),
locations AS (
    SELECT artist_id, artist_location AS location FROM records WHERE location <> '' GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY count(*) DESC, location) = 1
),
places AS (
    SELECT artist_id, artist_latitude AS latitude, artist_longitude AS longitude
    FROM records
    WHERE abs(latitude) <= 90 AND abs(longitude) <= 180
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY artist_id ORDER BY -count(*), latitude, longitude) = 1
),
counts AS (
    SELECT artist_id, count(DISTINCT song_id) AS songs,
           count(DISTINCT [artist_name, artist_location, artist_latitude::VARCHAR,
                           artist_longitude::VARCHAR]) AS variants
    FROM records
    GROUP BY ALL
)
SELECT artist_id, name, location, latitude, longitude, songs, variants
FROM counts
LEFT JOIN names USING (artist_id)
LEFT JOIN locations USING (artist_id)
LEFT JOIN places USING (artist_id)

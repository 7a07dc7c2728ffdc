WITH RECURSIVE names AS (
    SELECT DISTINCT artist_id,
           nullif(regexp_replace(trim(lower(artist_name), ' '), ' +', ' ', 'g'), '') AS name
    FROM song_catalog
    WHERE artist_id <> ''
),
reach AS (
    SELECT artist_id, artist_id AS reached FROM names
    UNION
    SELECT reach.artist_id, there.artist_id
    FROM reach JOIN names here ON here.artist_id = reached JOIN names there ON there.name = here.name
)
SELECT artist_id, min(reached) AS cluster_id, count(*) AS cluster_size FROM reach GROUP BY ALL

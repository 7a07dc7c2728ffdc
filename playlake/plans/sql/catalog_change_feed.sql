WITH start AS (
    SELECT song_id, title, artist_id, year, duration
    FROM song_catalog
    WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY song_id
        ORDER BY year DESC NULLS LAST, duration DESC NULLS LAST, title DESC NULLS LAST,
                 artist_id DESC NULLS LAST
    ) = 1
),
states AS (
    SELECT * FROM catalog_updates WHERE song_id IS NOT NULL
    UNION ALL BY NAME
    SELECT * FROM start
),
steps AS (
    SELECT file_path, song_id,
           CASE WHEN row_number() OVER by_song > 1 THEN concat_ws(',',
               CASE WHEN artist_id IS DISTINCT FROM lag(artist_id) OVER by_song THEN 'artist_id' END,
               CASE WHEN duration IS DISTINCT FROM lag(duration) OVER by_song THEN 'duration' END,
               CASE WHEN title IS DISTINCT FROM lag(title) OVER by_song THEN 'title' END,
               CASE WHEN year IS DISTINCT FROM lag(year) OVER by_song THEN 'year' END
           ) END AS changed_fields
    FROM states
    WINDOW by_song AS (PARTITION BY song_id ORDER BY delivered_at NULLS FIRST, file_path)
)
SELECT file_path, song_id,
       CASE WHEN changed_fields IS NULL THEN 'insert'
            WHEN changed_fields = '' THEN 'none'
            ELSE 'update' END AS change,
       changed_fields
FROM steps
WHERE file_path IS NOT NULL

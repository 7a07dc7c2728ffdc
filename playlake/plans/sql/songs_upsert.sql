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
latest AS (
    SELECT song_id, title, artist_id, year, duration, delivered_at
    FROM catalog_updates
    WHERE song_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY delivered_at DESC, file_path DESC) = 1
)
SELECT * EXCLUDE (delivered_at),
       CASE WHEN song_id IN (SELECT song_id FROM start) THEN 'updated' ELSE 'inserted' END AS origin,
       make_timestamp(epoch_us(delivered_at)) AS updated_at
FROM latest
UNION ALL
SELECT *, 'kept', NULL FROM start ANTI JOIN latest USING (song_id)

WITH recordings AS (
    SELECT song_id, artist_id, duration,
           regexp_replace(trim(lower(title), ' '), ' +', ' ', 'g') AS title_key
    FROM song_catalog
    WHERE artist_id <> '' AND duration > 0
)
SELECT a.song_id AS song_id_a, b.song_id AS song_id_b,
       min(abs(a.duration - b.duration)) AS duration_gap
FROM recordings a JOIN recordings b USING (artist_id, title_key)
WHERE a.song_id < b.song_id AND abs(a.duration - b.duration) <= 2
GROUP BY ALL

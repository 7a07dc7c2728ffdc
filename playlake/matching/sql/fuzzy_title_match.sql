-- DuckDB's levenshtein() counts bytes, so each pair's characters are first mapped to ASCII.
WITH spellings AS (
    SELECT DISTINCT artist, song
    FROM listen_log ANTI JOIN song_catalog ON title = song
    WHERE page = 'NextSong' AND artist <> '' AND song <> ''
),
pairs AS MATERIALIZED (
    SELECT artist, song, song_id, title,
           array_to_string(list_distinct(string_split(lower(song || title), '')), '') AS letters,
           (SELECT string_agg(chr(code::INT), '') FROM range(1, 128) codes(code)) AS ascii
    FROM spellings JOIN song_catalog ON lower(artist_name) = lower(artist)
    WHERE song_id IS NOT NULL AND abs(length(song) - length(title)) <= 2
)
SELECT artist, song, song_id, title,
       levenshtein(translate(lower(song), letters, ascii),
                   translate(lower(title), letters, ascii))::INT AS distance
FROM pairs
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY artist, song ORDER BY distance, song_id, title) = 1

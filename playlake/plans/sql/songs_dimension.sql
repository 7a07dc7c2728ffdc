WITH songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog)
SELECT * REPLACE (nullif(artist_id, '') AS artist_id) FROM songs

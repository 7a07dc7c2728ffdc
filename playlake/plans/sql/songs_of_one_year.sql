WITH songs AS (SELECT DISTINCT song_id, title, artist_id, year, duration FROM song_catalog)
SELECT song_id, title, duration FROM songs WHERE year = 1994

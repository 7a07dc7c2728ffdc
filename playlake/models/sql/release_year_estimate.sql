SELECT song_id, max(year) FILTER (year BETWEEN 1900 AND 2100) AS known_year
FROM song_catalog
WHERE song_id IS NOT NULL
GROUP BY song_id

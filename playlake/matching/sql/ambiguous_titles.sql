WITH plays AS (
    SELECT DISTINCT ts, user_id, level, song, artist, session_id, location, user_agent
    FROM listen_log
    WHERE page = 'NextSong'
),
titles AS (
    SELECT title, count(*) AS catalog_rows, count(DISTINCT song_id) AS song_ids,
           count(DISTINCT artist_id) AS artist_ids,
           (SELECT count(*) FROM plays WHERE song = title) AS plays
    FROM song_catalog
    WHERE title IS NOT NULL
    GROUP BY title
)
SELECT *, plays * (catalog_rows - 1) AS surplus_fact_rows FROM titles WHERE catalog_rows > 1

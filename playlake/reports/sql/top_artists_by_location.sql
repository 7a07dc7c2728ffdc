WITH plays AS (
    SELECT DISTINCT ts, user_id, level, song, artist, session_id, location, user_agent
    FROM listen_log
    WHERE page = 'NextSong'
),
fact AS (SELECT * FROM plays JOIN song_catalog ON title = song)
SELECT location,
       row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, artist_id)::INT AS position,
       artist_id, count(*) AS plays, count(*) / sum(count(*)) OVER (PARTITION BY location) AS share
FROM fact
WHERE location <> '' AND artist_id <> ''
GROUP BY location, artist_id
QUALIFY position <= 5

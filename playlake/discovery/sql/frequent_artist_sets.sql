WITH baskets AS (
    SELECT DISTINCT user_id, session_id, artist
    FROM listen_log
    WHERE page = 'NextSong' AND session_id IS NOT NULL AND user_id <> '' AND artist <> ''
),
twos AS (
    SELECT user_id, session_id, a.artist AS artist_1, b.artist AS artist_2
    FROM baskets a JOIN baskets b USING (user_id, session_id)
    WHERE a.artist < b.artist
    QUALIFY count(*) OVER (PARTITION BY artist_1, artist_2) >= 25
),
threes AS (
    SELECT twos.*, artist AS artist_3
    FROM twos JOIN baskets USING (user_id, session_id)
    WHERE artist_2 < artist
    QUALIFY count(*) OVER (PARTITION BY artist_1, artist_2, artist_3) >= 25
),
found AS (
    SELECT threes.*, artist AS artist_4
    FROM threes JOIN baskets USING (user_id, session_id)
    WHERE artist_3 < artist
    UNION ALL SELECT *, NULL FROM threes
)
SELECT artist_1, artist_2, artist_3, artist_4, count(*) AS sessions,
       sessions / (SELECT count(DISTINCT (user_id, session_id)) FROM baskets) AS support
FROM found
GROUP BY artist_1, artist_2, artist_3, artist_4
HAVING sessions >= 25

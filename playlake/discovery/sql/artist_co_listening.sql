WITH baskets AS (
    SELECT DISTINCT user_id, session_id, artist
    FROM listen_log
    WHERE page = 'NextSong' AND session_id IS NOT NULL AND user_id <> '' AND artist <> ''
),
counted AS (SELECT *, count(*) OVER (PARTITION BY artist) AS n FROM baskets)
SELECT a.artist AS artist_a, b.artist AS artist_b, count(*) AS sessions,
       sessions / (a.n + b.n - sessions) AS jaccard,
       sessions * (SELECT count(DISTINCT (user_id, session_id)) FROM baskets) / (a.n * b.n) AS lift
FROM counted a JOIN counted b USING (user_id, session_id)
WHERE a.artist < b.artist
GROUP BY a.artist, b.artist, a.n, b.n
HAVING sessions >= 5

WITH plays AS (
    SELECT ts, user_id, level, song, artist, session_id, location, user_agent, max(length) AS length
    FROM listen_log
    WHERE page = 'NextSong'
    GROUP BY ALL
),
gaps AS (
    SELECT song, artist, length, (min(ts) OVER later - ts) / 1000 AS gap
    FROM plays
    WHERE ts IS NOT NULL AND session_id IS NOT NULL AND user_id <> ''
    WINDOW later AS (
        PARTITION BY user_id, session_id ORDER BY ts
        RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING
    )
)
SELECT song, artist, count(*) AS judged, count(*) FILTER (gap < length / 2) AS skipped,
       skipped / judged AS skip_rate
FROM gaps
WHERE gap IS NOT NULL AND length > 0 AND song IS NOT NULL AND artist IS NOT NULL
GROUP BY song, artist

WITH RECURSIVE steps AS (
    SELECT song AS from_song,
           lead(song) OVER (PARTITION BY user_id, session_id ORDER BY ts, song) AS to_song
    FROM listen_log
    WHERE page = 'NextSong' AND user_id <> '' AND song <> ''
      AND session_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY user_id, session_id, ts, song
),
links AS MATERIALIZED (
    SELECT from_song, to_song, count(*) / sum(count(*)) OVER (PARTITION BY from_song) AS share
    FROM steps
    WHERE to_song IS NOT NULL
    GROUP BY from_song, to_song
),
titles AS MATERIALIZED (
    SELECT from_song AS song, count(to_song) = 0 AS is_dead_end, count(*) OVER () AS n
    FROM steps
    GROUP BY from_song
),
ranks AS (
    SELECT 0 AS iteration, *, 1 / n AS score FROM titles
    UNION ALL
    SELECT iteration + 1, song, is_dead_end, n,
           0.15 / n + 0.85 * (coalesce(received, 0) + sum(score * is_dead_end::INT) OVER () / n)
    FROM ranks
    LEFT JOIN (
        SELECT to_song, sum(score * share) AS received
        FROM ranks JOIN links ON from_song = song
        GROUP BY to_song
    ) ON to_song = song
    WHERE iteration < 20
)
SELECT song, score FROM ranks WHERE iteration = 20

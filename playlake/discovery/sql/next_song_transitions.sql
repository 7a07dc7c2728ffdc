WITH steps AS (
    SELECT song AS from_song,
           lead(song) OVER (PARTITION BY user_id, session_id ORDER BY ts, song) AS to_song
    FROM listen_log
    WHERE page = 'NextSong' AND user_id <> '' AND song <> ''
      AND session_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY user_id, session_id, ts, song
)
SELECT from_song,
       row_number() OVER (PARTITION BY from_song ORDER BY count(*) DESC, to_song)::INT AS position,
       to_song, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_song) AS probability
FROM steps
WHERE to_song IS NOT NULL
GROUP BY from_song, to_song
QUALIFY position <= 5

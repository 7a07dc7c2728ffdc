WITH plays AS (
    SELECT DISTINCT ts, user_id, level, song, artist, session_id, location, user_agent
    FROM listen_log
    WHERE page = 'NextSong'
),
songs AS (
    SELECT song_id, count(song) AS plays
    FROM song_catalog LEFT JOIN plays ON title = song
    WHERE song_id IS NOT NULL
    GROUP BY ALL
)
SELECT song_id, plays, row_number() OVER ranking AS position,
       sum(plays) OVER ranking / nullif(sum(plays) OVER (), 0) AS cumulative_share
FROM songs
WINDOW ranking AS (ORDER BY plays DESC, song_id)

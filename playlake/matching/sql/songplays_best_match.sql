WITH plays AS (
    SELECT ts, user_id, level, song, artist, session_id, location, user_agent, max(length) AS length
    FROM listen_log
    WHERE page = 'NextSong'
    GROUP BY ALL
),
numbered AS MATERIALIZED (SELECT *, row_number() OVER () AS play FROM plays)
SELECT ts, user_id, session_id, song, artist,
       first(song_id ORDER BY abs(duration - length) NULLS LAST, song_id) AS song_id,
       count(DISTINCT song_id) AS candidates
FROM numbered
LEFT JOIN (SELECT * FROM song_catalog WHERE song_id IS NOT NULL)
  ON regexp_replace(trim(lower(title), ' '), ' +', ' ', 'g') =
     regexp_replace(trim(lower(song), ' '), ' +', ' ', 'g')
 AND regexp_replace(trim(lower(artist_name), ' '), ' +', ' ', 'g') =
     regexp_replace(trim(lower(artist), ' '), ' +', ' ', 'g')
GROUP BY play, ts, user_id, session_id, song, artist

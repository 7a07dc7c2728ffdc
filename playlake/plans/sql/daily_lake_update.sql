WITH plays AS (
    SELECT DISTINCT ts, user_id, level, song, artist, session_id, location, user_agent
    FROM listen_log
    WHERE page = 'NextSong'
),
unmatched AS (SELECT * FROM plays ANTI JOIN song_catalog ON title = song WHERE song IS NOT NULL),
delivered AS (SELECT DISTINCT title, song_id, artist_id FROM catalog_updates),
outcomes AS (
    SELECT ts, 'matched' AS outcome FROM plays JOIN song_catalog ON title = song
    UNION ALL SELECT ts, 'recovered' FROM unmatched JOIN delivered ON title = song
    UNION ALL SELECT ts, 'waiting' FROM unmatched ANTI JOIN delivered ON title = song
)
SELECT year(epoch_ms(ts))::INT AS year, month(epoch_ms(ts))::INT AS month,
       count(*) FILTER (outcome = 'matched') AS matched_rows,
       count(*) FILTER (outcome = 'recovered') AS recovered_rows,
       count(*) FILTER (outcome = 'waiting') AS waiting_plays
FROM outcomes
GROUP BY ALL

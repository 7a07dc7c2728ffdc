WITH starts AS (
    SELECT user_id, ts, ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) AS pause
    FROM listen_log
    WHERE page = 'NextSong' AND user_id <> '' AND file_date - epoch_ms(ts)::DATE BETWEEN 0 AND 3
    GROUP BY user_id, ts
),
spells AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY user_id ORDER BY ts) AS spell
    FROM starts
)
SELECT user_id, epoch_ms(min(ts)) AS first_play, epoch_ms(max(ts)) AS last_play, count(*) AS plays
FROM spells
GROUP BY user_id, spell

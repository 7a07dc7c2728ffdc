WITH plays AS (
    SELECT DISTINCT ts, user_id, level, song, artist, session_id, location, user_agent
    FROM listen_log
    WHERE page = 'NextSong'
),
upgrades AS (
    SELECT DISTINCT user_id, ts AS ordered
    FROM listen_log
    WHERE page = 'Submit Upgrade' AND ts IS NOT NULL AND user_id <> ''
)
SELECT upgrades.user_id, epoch_ms(ordered) AS upgraded_at, song, artist, epoch_ms(ts) AS played_at,
       count(ts) OVER (PARTITION BY upgrades.user_id, ordered) AS plays_before
FROM upgrades
LEFT JOIN plays ON plays.user_id = upgrades.user_id AND ts < ordered AND ts >= ordered - 604800000
QUALIFY row_number() OVER (
    PARTITION BY upgrades.user_id, ordered
    ORDER BY ts DESC, song DESC NULLS LAST, artist DESC NULLS LAST
) = 1

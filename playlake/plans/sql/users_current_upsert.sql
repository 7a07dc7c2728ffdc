SELECT user_id, first_name, last_name, gender, level, epoch_ms(ts) AS last_played
FROM listen_log
WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY user_id
    ORDER BY ts DESC, item_in_session DESC NULLS LAST, level DESC NULLS LAST,
             last_name DESC NULLS LAST, first_name DESC NULLS LAST, gender DESC NULLS LAST
) = 1

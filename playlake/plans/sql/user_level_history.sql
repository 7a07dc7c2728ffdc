WITH observed AS (
    SELECT user_id, ts, max(level) AS level
    FROM listen_log
    WHERE ts IS NOT NULL AND level IS NOT NULL AND user_id <> ''
    GROUP BY ALL
),
changes AS (
    SELECT * FROM observed
    QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts)
)
SELECT user_id, (row_number() OVER by_user)::INT AS version, level, epoch_ms(ts) AS valid_from,
       epoch_ms(lead(ts) OVER by_user) AS valid_to, lead(ts) OVER by_user IS NULL AS is_current
FROM changes
WINDOW by_user AS (PARTITION BY user_id ORDER BY ts)

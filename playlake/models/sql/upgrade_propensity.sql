SELECT user_id,
       bool_or(page = 'Submit Upgrade' AND strftime(epoch_ms(ts), '%Y-%m') = '2019-01') IS TRUE
           AS upgraded
FROM listen_log
WHERE ts IS NOT NULL AND user_id <> ''
GROUP BY user_id
HAVING last(level ORDER BY ts, level)
       FILTER (level IS NOT NULL AND epoch_ms(ts) < TIMESTAMP '2019-01-01') = 'free'

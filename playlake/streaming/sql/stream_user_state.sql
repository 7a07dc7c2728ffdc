SELECT user_id, last(level ORDER BY ts, level) FILTER (level IS NOT NULL) AS level,
       epoch_ms(min(ts)) AS first_seen, epoch_ms(max(ts)) AS last_seen,
       count(DISTINCT ts) FILTER (page = 'Submit Upgrade') AS upgrades,
       count(DISTINCT ts) FILTER (page = 'Submit Downgrade') AS downgrades
FROM listen_log
WHERE ts IS NOT NULL AND user_id <> ''
GROUP BY user_id

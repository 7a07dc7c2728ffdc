WITH steps AS (
    SELECT DISTINCT user_id, ts, page
    FROM listen_log
    WHERE user_id <> '' AND file_date - epoch_ms(ts)::DATE BETWEEN 0 AND 3
),
viewed AS (SELECT * FROM steps WHERE page = 'Upgrade'),
ordered AS (SELECT * FROM steps WHERE page = 'Submit Upgrade')
SELECT viewed.user_id, epoch_ms(viewed.ts) AS viewed_at, epoch_ms(min(ordered.ts)) AS submitted_at,
       count(ordered.ts) > 0 AS converted
FROM viewed
LEFT JOIN ordered
  ON ordered.user_id = viewed.user_id AND ordered.ts BETWEEN viewed.ts AND viewed.ts + 3600000
GROUP BY viewed.user_id, viewed.ts

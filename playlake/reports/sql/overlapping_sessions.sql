WITH used AS (
    SELECT * FROM listen_log WHERE ts IS NOT NULL AND session_id IS NOT NULL AND user_id <> ''
),
spans AS (SELECT user_id, session_id, min(ts) AS began, max(ts) AS ended FROM used GROUP BY ALL),
compared AS (
    SELECT a.user_id, a.session_id, count(*) - 1 AS others,
           count(*) FILTER (b.began <= a.began) AS open_at_start
    FROM spans a JOIN spans b ON a.user_id = b.user_id AND a.began <= b.ended AND b.began <= a.ended
    GROUP BY ALL
)
SELECT user_id, count(*) AS sessions, count(*) FILTER (others > 0) AS overlapping,
       max(open_at_start) AS peak_sessions,
       (SELECT count(DISTINCT location) FROM used WHERE used.user_id = compared.user_id) AS locations
FROM compared
GROUP BY user_id
HAVING overlapping > 0

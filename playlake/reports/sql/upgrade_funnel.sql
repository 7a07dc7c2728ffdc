WITH used AS (SELECT * FROM listen_log WHERE ts IS NOT NULL AND user_id <> ''),
played AS (
    SELECT user_id, min(gender) AS least_gender,
           min(ts) FILTER (page = 'NextSong' AND level = 'free') AS step_1
    FROM used
    GROUP BY ALL
),
viewed AS (
    SELECT user_id, min(ts) AS step_2 FROM used JOIN played USING (user_id)
    WHERE page = 'Upgrade' AND ts > step_1 GROUP BY ALL
),
ordered AS (
    SELECT user_id, min(ts) AS step_3 FROM used JOIN viewed USING (user_id)
    WHERE page = 'Submit Upgrade' AND ts > step_2 GROUP BY ALL
),
paying AS (
    SELECT user_id, min(ts) AS step_4 FROM used JOIN ordered USING (user_id)
    WHERE page = 'NextSong' AND level = 'paid' AND ts > step_3 GROUP BY ALL
)
SELECT least_gender AS gender, count(*) AS free_listeners, count(step_2) AS viewed,
       count(step_3) AS submitted, count(step_4) AS paid_listeners,
       avg(step_3 - step_1) / 3600000 AS mean_hours_to_submit
FROM played
LEFT JOIN viewed USING (user_id)
LEFT JOIN ordered USING (user_id)
LEFT JOIN paying USING (user_id)
WHERE step_1 IS NOT NULL
GROUP BY ALL

WITH members AS (
    SELECT user_id,
           date_trunc('week', epoch_ms(floor(min(registration))::BIGINT))::DATE AS cohort_week
    FROM listen_log
    WHERE user_id <> '' AND registration IS NOT NULL
    GROUP BY ALL
),
cohorts AS (SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size FROM members),
active AS (
    SELECT DISTINCT user_id, date_trunc('week', epoch_ms(ts))::DATE AS week
    FROM listen_log
    WHERE page = 'NextSong'
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS week_offset, cohort_size,
       count(*) AS active_users, count(*) / cohort_size AS retention
FROM cohorts JOIN active USING (user_id)
WHERE week >= cohort_week
GROUP BY cohort_week, week, cohort_size

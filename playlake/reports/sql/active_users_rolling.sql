WITH visits AS (
    SELECT DISTINCT user_id, epoch_ms(ts)::DATE AS active,
           min(epoch_ms(ts)::DATE) OVER (PARTITION BY user_id) AS first_active
    FROM listen_log
    WHERE page = 'NextSong' AND ts IS NOT NULL AND user_id <> ''
),
days AS (
    SELECT unnest(generate_series(min(active), max(active), INTERVAL 1 DAY))::DATE AS day FROM visits
)
SELECT day, count(DISTINCT user_id) FILTER (active = day) AS users_1d,
       count(DISTINCT user_id) FILTER (active > day - 7) AS users_7d,
       count(DISTINCT user_id) AS users_28d,
       count(DISTINCT user_id) FILTER (first_active = day) AS new_users
FROM days LEFT JOIN visits ON active BETWEEN day - 27 AND day
GROUP BY day

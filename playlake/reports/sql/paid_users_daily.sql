WITH used AS (
    SELECT user_id, epoch_ms(ts)::DATE AS seen, last(level ORDER BY ts, level) AS level
    FROM listen_log
    WHERE ts IS NOT NULL AND user_id <> '' AND level IN ('free', 'paid')
    GROUP BY ALL
),
days AS (SELECT unnest(generate_series(min(seen), max(seen), INTERVAL 1 DAY))::DATE AS day FROM used),
levels AS (
    SELECT day, user_id, arg_max(level, seen) AS level FROM days JOIN used ON seen <= day GROUP BY ALL
),
moves AS (SELECT *, lag(level) OVER (PARTITION BY user_id ORDER BY day) AS earlier FROM levels)
SELECT day, count(*) FILTER (level = 'free') AS free_users,
       count(*) FILTER (level = 'paid') AS paid_users,
       count(*) FILTER (level = 'paid' AND earlier = 'free') AS upgrades,
       count(*) FILTER (level = 'free' AND earlier = 'paid') AS downgrades
FROM moves
GROUP BY day

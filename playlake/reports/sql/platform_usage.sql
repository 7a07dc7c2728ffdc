WITH events AS (SELECT DISTINCT * EXCLUDE (file_date) FROM listen_log)
SELECT CASE WHEN coalesce(user_agent, '') = '' THEN 'unknown'
            WHEN contains(user_agent, 'iPhone') THEN 'iPhone'
            WHEN contains(user_agent, 'iPad') THEN 'iPad'
            WHEN contains(user_agent, 'Android') THEN 'Android'
            WHEN contains(user_agent, 'Windows') THEN 'Windows'
            WHEN contains(user_agent, 'Macintosh') THEN 'Macintosh'
            WHEN contains(user_agent, 'Linux') THEN 'Linux'
            ELSE 'other' END AS platform,
       level, count(*) AS events, count(*) FILTER (page = 'NextSong') AS plays,
       count(DISTINCT nullif(user_id, '')) AS users,
       count(*) FILTER (status >= 400) / count(*) AS error_rate
FROM events
GROUP BY ALL

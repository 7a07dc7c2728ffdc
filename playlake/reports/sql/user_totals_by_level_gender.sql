WITH users AS (
    SELECT DISTINCT user_id, first_name, last_name, gender, level
    FROM listen_log
    WHERE page = 'NextSong'
)
SELECT 'level' AS scope, level AS category, count(*) AS user_rows,
       count(DISTINCT nullif(user_id, '')) AS user_ids
FROM users GROUP BY level
UNION ALL
SELECT 'gender', gender, count(*), count(DISTINCT nullif(user_id, '')) FROM users GROUP BY gender
UNION ALL
SELECT 'all', NULL, count(*), count(DISTINCT nullif(user_id, '')) FROM users

WITH users AS (
    SELECT DISTINCT user_id, first_name, last_name, gender, level
    FROM listen_log
    WHERE page = 'NextSong'
)
SELECT level, gender, count(*) AS user_rows FROM users GROUP BY ALL

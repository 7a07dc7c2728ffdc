WITH users AS (
    SELECT DISTINCT user_id, first_name, last_name, gender, level
    FROM listen_log
    WHERE page = 'NextSong'
)
SELECT level, gender, grouping(level) = 1 AS all_levels, grouping(gender) = 1 AS all_genders,
       count(*) AS user_rows
FROM users
GROUP BY CUBE (level, gender)
HAVING count(*) > 0

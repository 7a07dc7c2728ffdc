WITH plays AS (
    SELECT ts, user_id, level, song, artist, session_id, location, user_agent, max(length) AS length
    FROM listen_log
    WHERE page = 'NextSong'
    GROUP BY ALL
),
used AS (SELECT *, epoch_ms(ts)::DATE AS day FROM plays WHERE ts IS NOT NULL AND user_id <> ''),
runs AS (
    SELECT DISTINCT user_id, day,
           day - dense_rank() OVER (PARTITION BY user_id ORDER BY day)::INT AS run
    FROM used
),
streaks AS (
    SELECT user_id, max(n)::INT AS longest_streak
    FROM (SELECT user_id, count(*) AS n FROM runs GROUP BY user_id, run)
    GROUP BY ALL
),
favourites AS (
    SELECT user_id, artist AS top_artist FROM used WHERE artist <> '' GROUP BY user_id, artist
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist) = 1
)
SELECT user_id, count(*) AS plays, coalesce(sum(length) FILTER (length > 0), 0) AS seconds,
       count(DISTINCT session_id) AS sessions, count(DISTINCT day)::INT AS active_days,
       longest_streak, count(*) FILTER (level = 'paid') / count(*) AS paid_share, top_artist
FROM used JOIN streaks USING (user_id) LEFT JOIN favourites USING (user_id)
GROUP BY ALL

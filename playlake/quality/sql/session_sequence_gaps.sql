WITH items AS (
    SELECT DISTINCT user_id, session_id, item_in_session AS item
    FROM listen_log
    WHERE user_id <> '' AND session_id IS NOT NULL AND item_in_session >= 0
)
SELECT user_id, session_id,
       lag(item, 1, -1) OVER (PARTITION BY user_id, session_id ORDER BY item) + 1 AS first_missing,
       item - 1 AS last_missing, item - first_missing AS missing_items
FROM items
QUALIFY missing_items > 0

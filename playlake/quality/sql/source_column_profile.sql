WITH cells AS (
    SELECT 'listen_log' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM listen_log)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'song_catalog', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM song_catalog)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
counts AS (
    SELECT table_name, column_name, value, count(*) AS n FROM cells GROUP BY ALL
    UNION ALL SELECT 'listen_log', column_name, NULL, 0 FROM (DESCRIBE listen_log)
    UNION ALL SELECT 'song_catalog', column_name, NULL, 0 FROM (DESCRIBE song_catalog)
)
SELECT table_name, column_name, sum(n)::BIGINT AS row_count,
       sum(n) FILTER (value IS NULL)::BIGINT AS null_count,
       coalesce(sum(n) FILTER (value = ''), 0)::BIGINT AS empty_count,
       count(value) AS distinct_count,
       coalesce(max(n) FILTER (value IS NOT NULL), 0) AS top_count
FROM counts
GROUP BY ALL

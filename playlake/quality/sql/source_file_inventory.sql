WITH files AS (
    SELECT 'catalog' AS source, file_path, body,
           CASE WHEN regexp_full_match(file_path, 'song_data(/[^/]*){4}\.json') THEN 'nested'
                ELSE 'ignored' END AS layout
    FROM song_files
    UNION ALL
    SELECT 'log', file_path, body,
           CASE WHEN regexp_full_match(file_path, 'log_data(/[^/]*){3}\.json') THEN 'nested'
                WHEN regexp_full_match(file_path, 'log_data/[^/]*\.json') THEN 'flat'
                ELSE 'ignored' END
    FROM log_lines
)
SELECT source, layout, count(DISTINCT file_path) AS files, count(*) AS records,
       sum(strlen(body))::BIGINT AS body_bytes
FROM files
GROUP BY ALL

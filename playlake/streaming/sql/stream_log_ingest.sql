WITH lines AS MATERIALIZED (
    SELECT file_path, regexp_full_match(body, ' *') AS is_blank,
           CASE WHEN NOT json_valid(body) THEN NULL
                WHEN json_type(body) = 'OBJECT' THEN body END AS doc
    FROM log_lines
    WHERE regexp_full_match(file_path, 'log_data(/[^/]*){3}\.json')
),
timed AS (
    SELECT *, try_cast(regexp_extract(json_extract(doc, 'ts'), '^-?[0-9]+$') AS BIGINT) AS ts FROM lines
)
SELECT file_path, count(doc) AS loaded,
       count(*) FILTER (doc IS NULL AND NOT is_blank) AS quarantined,
       count(*) FILTER (is_blank) AS blank, count(*) FILTER ((doc->>'page') = 'NextSong') AS plays,
       epoch_ms(min(ts)) AS first_time, epoch_ms(max(ts)) AS last_time
FROM timed
GROUP BY file_path

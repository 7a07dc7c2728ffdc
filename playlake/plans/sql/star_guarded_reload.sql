WITH attempts(attempt, pattern, offers_all) AS (
    VALUES (1, 'log_data(/[^/]*){3}\.json', true),
           (2, 'log_data(/[^/]*){3}\.json', false),
           (3, 'log_data/[^/]*\.json', false)
),
catalog_files AS MATERIALIZED (
    SELECT CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS doc
    FROM song_files
    WHERE regexp_full_match(file_path, 'song_data(/[^/]*){4}\.json')
),
offered AS MATERIALIZED (
    SELECT attempt, file_path, regexp_full_match(file_path, pattern) AS is_matched,
           CASE WHEN json_valid(body) THEN if(json_type(body) = 'OBJECT', body, NULL) END AS doc
    FROM attempts, log_lines
    WHERE offers_all OR NOT regexp_full_match(file_path, 'log_data(/[^/]*){3}\.json')
),
play_rows AS (
    SELECT attempt, doc->>'userId' AS user_id, doc->>'level' AS level, doc->>'song' AS song,
           doc->>'artist' AS artist, doc->>'location' AS location, doc->>'userAgent' AS user_agent,
           try_cast(regexp_extract(json_extract(doc, 'ts'), '^-?[0-9]+$') AS BIGINT) AS ts,
           try_cast(regexp_extract(json_extract(doc, 'sessionId'), '^-?[0-9]+$') AS BIGINT) AS session_id
    FROM offered
    WHERE is_matched AND (doc->>'page') = 'NextSong'
),
fact AS (
    SELECT attempt
    FROM (SELECT DISTINCT * FROM play_rows) JOIN catalog_files ON (doc->>'title') = song
),
intake AS (
    SELECT attempt,
           count(DISTINCT file_path) FILTER (is_matched) AS matched_files,
           count(DISTINCT file_path) FILTER (NOT is_matched) AS skipped_files,
           count(*) FILTER (is_matched AND doc IS NULL) AS bad_lines
    FROM attempts LEFT JOIN offered USING (attempt)
    GROUP BY attempt
),
outcomes AS (
    SELECT *,
           max(if(matched_files > 0 AND EXISTS (FROM catalog_files), attempt, NULL))
               OVER (ORDER BY attempt) AS last_loaded
    FROM intake
)
SELECT attempt, if(attempt = last_loaded, 'loaded', 'refused') AS outcome,
       matched_files, skipped_files, bad_lines,
       (SELECT count(*) FROM play_rows WHERE play_rows.attempt = last_loaded) AS time_rows,
       (SELECT count(*) FROM fact WHERE fact.attempt = last_loaded) AS songplay_rows
FROM outcomes

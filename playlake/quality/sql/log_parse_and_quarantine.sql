WITH lines AS MATERIALIZED (
    SELECT *, CASE WHEN NOT json_valid(body) THEN NULL
                   WHEN json_type(body) = 'OBJECT' THEN body END AS doc
    FROM log_lines
),
parsed AS (
    SELECT file_path, line_no, body, doc,
           doc->>'artist' AS artist, doc->>'auth' AS auth, doc->>'firstName' AS first_name,
           doc->>'gender' AS gender,
           try_cast(regexp_extract(json_extract(doc, 'itemInSession'), '^-?[0-9]+$') AS BIGINT) AS item_in_session,
           doc->>'lastName' AS last_name,
           try_cast(json_extract(doc, 'length')::VARCHAR AS DOUBLE) AS length,
           doc->>'level' AS level, doc->>'location' AS location, doc->>'method' AS method,
           doc->>'page' AS page,
           try_cast(json_extract(doc, 'registration')::VARCHAR AS DOUBLE) AS registration,
           try_cast(regexp_extract(json_extract(doc, 'sessionId'), '^-?[0-9]+$') AS BIGINT) AS session_id,
           doc->>'song' AS song,
           try_cast(regexp_extract(json_extract(doc, 'status'), '^-?[0-9]+$') AS BIGINT) AS status,
           try_cast(regexp_extract(json_extract(doc, 'ts'), '^-?[0-9]+$') AS BIGINT) AS ts,
           doc->>'userAgent' AS user_agent, doc->>'userId' AS user_id
    FROM lines
)
SELECT file_path, line_no,
       CASE WHEN regexp_full_match(body, ' *') THEN 'blank'
            WHEN doc IS NULL THEN 'malformed'
            WHEN list_count([item_in_session, length, registration, session_id, status, ts]) <
                 list_count(doc->>['itemInSession', 'length', 'registration', 'sessionId',
                                   'status', 'ts']) THEN 'wrong_type'
            ELSE 'ok' END AS verdict,
       * EXCLUDE (file_path, line_no, body, doc)
FROM parsed

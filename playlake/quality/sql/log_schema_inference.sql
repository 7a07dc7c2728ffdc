WITH objects AS MATERIALIZED (
    SELECT body FROM log_lines WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
),
entries AS (SELECT entry.key, nullif(entry.type, 'NULL') AS kind FROM objects, json_each(body) entry)
SELECT key AS field,
       CASE WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'bigint'
            WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
            WHEN bool_and(kind = 'BOOLEAN') THEN 'boolean'
            WHEN bool_and(kind = 'OBJECT') THEN 'struct'
            WHEN bool_and(kind = 'ARRAY') THEN 'array'
            ELSE 'string' END AS inferred_type,
       CASE WHEN key IN ('itemInSession', 'sessionId', 'status', 'ts') THEN 'bigint'
            WHEN key IN ('length', 'registration') THEN 'double'
            WHEN key IN ('artist', 'auth', 'firstName', 'gender', 'lastName', 'level', 'location',
                         'method', 'page', 'song', 'userAgent', 'userId') THEN 'string'
       END AS declared_type,
       inferred_type IS DISTINCT FROM declared_type AS drifted
FROM entries
GROUP BY key

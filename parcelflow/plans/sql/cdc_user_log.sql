-- Every user change message that is a JSON object with convertible fields, as a typed log row.
WITH m AS (
  SELECT value
  FROM change_messages
  WHERE topic = 'cdc.public.users' AND value IS NOT NULL AND value <> ''
    AND json_valid(value) AND json_type(value) = 'OBJECT'
)
SELECT CAST(json_extract_string(value, '$.id') AS BIGINT) AS id,
       json_extract_string(value, '$.name') AS name,
       json_extract_string(value, '$.email') AS email,
       json_extract_string(value, '$.created_at') AS created_at,
       json_extract_string(value, '$.updated_at') AS updated_at,
       json_extract_string(value, '$.__op') AS operation,
       CAST(json_extract_string(value, '$.__ts_ms') AS BIGINT) AS ts_ms
FROM m
WHERE coalesce(json_type(value, '$.id'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
  AND coalesce(json_type(value, '$.__ts_ms'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
  AND coalesce(json_type(value, '$.name'), 'NULL') NOT IN ('OBJECT', 'ARRAY')
  AND coalesce(json_type(value, '$.email'), 'NULL') NOT IN ('OBJECT', 'ARRAY')
  AND coalesce(json_type(value, '$.created_at'), 'NULL') NOT IN ('OBJECT', 'ARRAY')
  AND coalesce(json_type(value, '$.updated_at'), 'NULL') NOT IN ('OBJECT', 'ARRAY')
  AND coalesce(json_type(value, '$.__op'), 'NULL') NOT IN ('OBJECT', 'ARRAY')

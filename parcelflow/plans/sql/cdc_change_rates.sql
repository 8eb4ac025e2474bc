-- Hourly counts of row changes per table and operation, over change messages with a non-null __ts_ms.
WITH m AS (
  SELECT value
  FROM change_messages
  WHERE topic IN ('cdc.public.users', 'cdc.public.orders', 'cdc.public.products')
    AND value IS NOT NULL AND value <> '' AND json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.__ts_ms') IS NOT NULL AND json_type(value, '$.__ts_ms') <> 'NULL'
)
SELECT
  CASE WHEN json_type(value, '$.__source') <> 'OBJECT' OR json_type(value, '$.__source.table') IS NULL THEN 'unknown'
       WHEN json_type(value, '$.__source.table') = 'NULL' THEN 'null'
       WHEN json_type(value, '$.__source.table') IN ('OBJECT', 'ARRAY') THEN ''
       ELSE json_extract_string(value, '$.__source.table') END AS table_name,
  CASE WHEN json_type(value, '$.__op') IS NULL THEN 'unknown'
       WHEN json_type(value, '$.__op') = 'NULL' THEN 'null'
       WHEN json_type(value, '$.__op') IN ('OBJECT', 'ARRAY') THEN ''
       ELSE json_extract_string(value, '$.__op') END AS operation,
  date_trunc('hour', make_timestamp(CAST(json_extract(value, '$.__ts_ms') AS BIGINT) * 1000)) AS hour,
  count(*) AS changes
FROM m
GROUP BY 1, 2, 3

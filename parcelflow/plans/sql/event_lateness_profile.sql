-- Rows and largest lateness (arrival minus the message's event time) per topic and bucket.
-- Strict JSON: outside string literals, no bare NaN or Infinity token.
WITH m AS (
  SELECT topic, timestamp AS arrival, value,
         value IS NOT NULL AND json_valid(value)
           AND NOT regexp_matches(regexp_replace(value, '"(\\.|[^"\\])*"', '', 'g'), '(NaN|Infinity)') AS strict
  FROM estate_messages
), e AS (
  SELECT topic, arrival,
         CASE WHEN strict AND json_type(value) = 'OBJECT' AND json_type(value, '$.timestamp') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(value, '$.timestamp'),
                                         '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?')
              THEN CAST(json_extract_string(value, '$.timestamp') AS TIMESTAMP) END AS event_time
  FROM m
), l AS (
  SELECT topic, event_time, epoch_us(arrival) - epoch_us(event_time) AS lateness FROM e
)
SELECT topic,
       CASE WHEN event_time IS NULL THEN 'no_event_time'
            WHEN lateness < 0 THEN 'ahead'
            WHEN lateness < 60000000 THEN '0-1m'
            WHEN lateness < 300000000 THEN '1-5m'
            WHEN lateness < 3600000000 THEN '5-60m'
            WHEN lateness < 86400000000 THEN '1-24h'
            ELSE 'over_24h' END AS bucket,
       count(*) AS rows,
       CAST(trunc(max(lateness) / 1000000) AS BIGINT) AS max_lateness_seconds
FROM l
GROUP BY 1, 2

-- Interaction messages that are one strict JSON object (any fields), landed as received.
-- Strict JSON: outside string literals, no bare NaN or Infinity token.
SELECT key, value, partition, "offset", timestamp
FROM estate_messages
WHERE topic = 'property-interactions' AND value IS NOT NULL AND value <> '' AND json_valid(value)
  AND NOT regexp_matches(regexp_replace(value, '"(\\.|[^"\\])*"', '', 'g'), '(NaN|Infinity)')
  AND json_type(value) = 'OBJECT'

-- One row per distinct (topic, key, value): the earliest copy by (arrival, partition, offset).
SELECT topic, key, value,
       arg_min(partition, (timestamp, partition, "offset")) AS partition,
       arg_min("offset", (timestamp, partition, "offset")) AS "offset",
       min(timestamp) AS timestamp
FROM estate_messages
GROUP BY topic, key, value

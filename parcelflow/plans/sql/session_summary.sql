-- Per session: interactions, distinct properties and users, first and last time, duration.
SELECT session_id, count(*) AS interactions, count(DISTINCT property_id) AS properties,
       count(DISTINCT user_id) AS users, min(interaction_date) AS first_at,
       max(interaction_date) AS last_at,
       (epoch_us(max(interaction_date)) - epoch_us(min(interaction_date))) // 1000000 AS duration_seconds
FROM property_interactions
WHERE session_id IS NOT NULL
GROUP BY session_id

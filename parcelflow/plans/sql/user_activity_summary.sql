-- Per user: interactions, views, distinct properties and sessions, first and last activity.
SELECT user_id, count(*) AS interactions,
       count(*) FILTER (WHERE lower(trim(interaction_type)) = 'view') AS views,
       count(DISTINCT property_id) AS properties, count(DISTINCT session_id) AS sessions,
       min(interaction_date) AS first_at, max(interaction_date) AS last_at
FROM property_interactions
WHERE user_id IS NOT NULL
GROUP BY user_id

-- Per property: counts by interaction type, other types, total and distinct users.
SELECT property_id,
       count(*) FILTER (WHERE lower(trim(interaction_type)) = 'view') AS views,
       count(*) FILTER (WHERE lower(trim(interaction_type)) = 'favorite') AS favorites,
       count(*) FILTER (WHERE lower(trim(interaction_type)) = 'contact') AS contacts,
       count(*) FILTER (WHERE lower(trim(interaction_type)) = 'schedule_tour') AS tours,
       count(*) FILTER (WHERE lower(trim(interaction_type)) = 'share') AS shares,
       count(*) FILTER (WHERE interaction_type IS NULL OR lower(trim(interaction_type))
                        NOT IN ('view', 'favorite', 'contact', 'schedule_tour', 'share')) AS other,
       count(*) AS total, count(DISTINCT user_id) AS unique_users
FROM property_interactions
GROUP BY property_id

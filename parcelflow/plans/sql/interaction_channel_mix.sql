-- Daily interactions and views per device type and source.
SELECT CAST(interaction_date AS DATE) AS day, device_type, source, count(*) AS interactions,
       count(*) FILTER (WHERE lower(trim(interaction_type)) = 'view') AS views
FROM property_interactions
WHERE interaction_date IS NOT NULL
GROUP BY 1, 2, 3

-- Rows breaking the declared not-null, key, unique and foreign-key rules.
SELECT DISTINCT * FROM (
  SELECT 'property_listings' AS table_name, 'pk_id' AS rule, coalesce(CAST(id AS VARCHAR), 'null') AS key
  FROM property_listings GROUP BY id HAVING count(*) > 1 OR id IS NULL
  UNION ALL
  SELECT 'property_listings', 'not_null_property_id', coalesce(CAST(id AS VARCHAR), 'null')
  FROM property_listings WHERE property_id IS NULL
  UNION ALL
  SELECT 'property_listings', 'not_null_price', coalesce(CAST(id AS VARCHAR), 'null')
  FROM property_listings WHERE price IS NULL
  UNION ALL
  SELECT 'property_listings', 'unique_property_id', property_id
  FROM property_listings WHERE property_id IS NOT NULL GROUP BY property_id HAVING count(*) > 1
  UNION ALL
  SELECT 'property_listings', 'fk_neighborhood', coalesce(CAST(id AS VARCHAR), 'null')
  FROM property_listings l
  WHERE neighborhood_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM neighborhoods n WHERE n.id = l.neighborhood_id)
  UNION ALL
  SELECT 'property_listings', 'fk_property_type', coalesce(CAST(id AS VARCHAR), 'null')
  FROM property_listings l
  WHERE property_type_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM property_types t WHERE t.id = l.property_type_id)
  UNION ALL
  SELECT 'price_changes', 'pk_id', coalesce(CAST(id AS VARCHAR), 'null')
  FROM price_changes GROUP BY id HAVING count(*) > 1 OR id IS NULL
  UNION ALL
  SELECT 'price_changes', 'not_null_property_id', coalesce(CAST(id AS VARCHAR), 'null')
  FROM price_changes WHERE property_id IS NULL
  UNION ALL
  SELECT 'property_interactions', 'pk_id', coalesce(CAST(id AS VARCHAR), 'null')
  FROM property_interactions GROUP BY id HAVING count(*) > 1 OR id IS NULL
  UNION ALL
  SELECT 'property_interactions', 'not_null_property_id', coalesce(CAST(id AS VARCHAR), 'null')
  FROM property_interactions WHERE property_id IS NULL
)

-- Active listings per neighborhood and property type: count, mean price, mean price per square foot.
WITH a AS (
  SELECT l.*, n.name AS neighborhood_name, n.city, t.type_name AS property_type
  FROM property_listings l
  JOIN neighborhoods n ON l.neighborhood_id = n.id
  JOIN property_types t ON l.property_type_id = t.id
  WHERE l.is_active
)
SELECT neighborhood_id, property_type, neighborhood_name, city, count(*) AS listings,
       CAST(CAST((2 * sum(CAST(price * 100 AS HUGEINT)) + count(price)) // (2 * count(price)) AS DECIMAL(14,0)) / 100 AS DECIMAL(12,2)) AS avg_price,
       CAST(round(avg(CASE WHEN square_feet > 0 THEN CAST(price AS DOUBLE) / square_feet END), 2) AS DECIMAL(10,2)) AS avg_price_per_sqft
FROM a
GROUP BY neighborhood_id, property_type, neighborhood_name, city

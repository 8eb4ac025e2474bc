-- Each listing's price set to the new price of its last change by (change_date, id).
WITH u AS (
  SELECT property_id, arg_max(new_price, (change_date, id)) AS new_price
  FROM price_changes
  WHERE property_id IS NOT NULL AND new_price IS NOT NULL AND change_date IS NOT NULL
  GROUP BY property_id
)
SELECT l.id, l.property_id, l.neighborhood_id, l.property_type_id,
       coalesce(u.new_price, l.price) AS price, l.bedrooms, l.bathrooms, l.square_feet,
       l.lot_size_sqft, l.year_built, l.listing_date, l.is_active, l.latitude, l.longitude
FROM property_listings l LEFT JOIN u ON l.property_id = u.property_id

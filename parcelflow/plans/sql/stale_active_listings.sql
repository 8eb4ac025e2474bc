-- Active listings at 2026-03-25 12:00 with no interaction in the thirty days before.
SELECT l.property_id, l.neighborhood_id, l.price, l.listing_date,
       CAST(date_diff('day', CAST(l.listing_date AS DATE), DATE '2026-03-25') AS INTEGER) AS days_on_market
FROM property_listings l
WHERE l.is_active AND l.listing_date <= TIMESTAMP '2026-03-25 12:00:00'
  AND NOT EXISTS (
    SELECT 1 FROM property_interactions i
    WHERE i.property_id = l.property_id
      AND i.interaction_date > TIMESTAMP '2026-02-23 12:00:00'
      AND i.interaction_date <= TIMESTAMP '2026-03-25 12:00:00')

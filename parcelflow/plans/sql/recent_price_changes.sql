-- Changes since midnight thirty days before 2026-03-25 12:00, with neighborhood, amount and percentage.
SELECT c.id, c.property_id, c.old_price, c.new_price, c.change_date, c.change_reason,
       l.neighborhood_id, n.name AS neighborhood_name,
       CAST(c.new_price - c.old_price AS DECIMAL(13,2)) AS price_change,
       CASE WHEN c.old_price = 0 THEN NULL
            ELSE CAST(c.new_price - c.old_price AS DOUBLE) / CAST(c.old_price AS DOUBLE) * 100 END AS price_change_pct
FROM price_changes c
JOIN property_listings l ON c.property_id = l.property_id
JOIN neighborhoods n ON l.neighborhood_id = n.id
WHERE c.change_date >= TIMESTAMP '2026-02-23 00:00:00'

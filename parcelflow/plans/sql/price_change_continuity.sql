-- Changes whose old price differs from the new price of the property's previous change.
WITH s AS (
  SELECT id, property_id, change_date, old_price,
         lag(id) OVER w AS previous_id, lag(new_price) OVER w AS previous_new_price,
         row_number() OVER w AS n
  FROM price_changes
  WHERE change_date IS NOT NULL
  WINDOW w AS (PARTITION BY property_id ORDER BY change_date, id)
)
SELECT id, property_id, change_date, old_price, previous_id, previous_new_price
FROM s
WHERE n > 1 AND old_price IS DISTINCT FROM previous_new_price

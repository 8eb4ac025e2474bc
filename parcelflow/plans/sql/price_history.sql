-- Each change of a property's exported price against its previous export.
WITH s AS (SELECT DISTINCT ON (snapshot_at, id) * FROM property_snapshots),
v AS (
  SELECT id, snapshot_at, updated_at, price,
         lag(price) OVER (PARTITION BY id ORDER BY snapshot_at) AS old_price,
         row_number() OVER (PARTITION BY id ORDER BY snapshot_at) AS n
  FROM s
)
SELECT id AS property_id, old_price, price AS new_price, coalesce(updated_at, snapshot_at) AS changed_at
FROM v
WHERE n > 1 AND price IS DISTINCT FROM old_price

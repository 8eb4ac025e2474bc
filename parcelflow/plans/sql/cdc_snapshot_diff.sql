-- Creates, updates and deletes between consecutive exports; the first export is a snapshot read.
WITH s AS (SELECT DISTINCT ON (snapshot_at, id) * FROM property_snapshots),
e AS (SELECT snapshot_at, row_number() OVER (ORDER BY snapshot_at) AS k FROM (SELECT DISTINCT snapshot_at FROM s)),
c AS (SELECT s.*, e.k FROM s JOIN e USING (snapshot_at)),
p AS (SELECT c.* EXCLUDE (k, snapshot_at), c.k + 1 AS k FROM c),
j AS (
  SELECT coalesce(c.k, p.k) AS k,
         c.id, c.address, c.price, c.bedrooms, c.bathrooms, c.square_feet, c.created_at, c.updated_at,
         p.id AS p_id, p.address AS p_address, p.price AS p_price, p.bedrooms AS p_bedrooms,
         p.bathrooms AS p_bathrooms, p.square_feet AS p_square_feet, p.created_at AS p_created_at,
         p.updated_at AS p_updated_at
  FROM c FULL OUTER JOIN p ON c.id = p.id AND c.k = p.k
),
o AS (
  SELECT k,
         CASE WHEN k = 1 THEN 'r'
              WHEN p_id IS NULL THEN 'c'
              WHEN id IS NULL THEN 'd'
              WHEN address IS DISTINCT FROM p_address OR price IS DISTINCT FROM p_price
                OR bedrooms IS DISTINCT FROM p_bedrooms OR bathrooms IS DISTINCT FROM p_bathrooms
                OR square_feet IS DISTINCT FROM p_square_feet OR created_at IS DISTINCT FROM p_created_at
                OR updated_at IS DISTINCT FROM p_updated_at THEN 'u' END AS op,
         coalesce(id, p_id) AS id,
         CASE WHEN id IS NULL THEN p_address ELSE address END AS address,
         CASE WHEN id IS NULL THEN p_price ELSE price END AS price,
         CASE WHEN id IS NULL THEN p_bedrooms ELSE bedrooms END AS bedrooms,
         CASE WHEN id IS NULL THEN p_bathrooms ELSE bathrooms END AS bathrooms,
         CASE WHEN id IS NULL THEN p_square_feet ELSE square_feet END AS square_feet,
         CASE WHEN id IS NULL THEN p_created_at ELSE created_at END AS created_at,
         CASE WHEN id IS NULL THEN p_updated_at ELSE updated_at END AS updated_at
  FROM j
)
SELECT e.snapshot_at, o.id, o.address, o.price, o.bedrooms, o.bathrooms, o.square_feet,
       o.created_at, o.updated_at, o.op, CAST(epoch_ms(e.snapshot_at) AS BIGINT) AS ts_ms
FROM o JOIN e ON o.k = e.k
WHERE o.op IS NOT NULL

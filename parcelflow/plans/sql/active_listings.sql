-- Active listings with a known neighborhood and property type, plus their names.
SELECT l.*, n.name AS neighborhood_name, n.city, n.state, t.type_name AS property_type
FROM property_listings l
JOIN neighborhoods n ON l.neighborhood_id = n.id
JOIN property_types t ON l.property_type_id = t.id
WHERE l.is_active

SELECT 'a' AS source, id, country, city, NULL::VARCHAR AS host_location, name, price, host_id FROM listings_a
UNION ALL SELECT 'b', id, NULL, NULL, host_location, name, price, host_id FROM listings_b

WITH lr AS (SELECT * FROM listings_a UNION ALL BY NAME SELECT * FROM listings_b),
ver AS (SELECT DISTINCT id AS listing_id, name, property_type, room_type, TRY_CAST(nullif(regexp_extract(price, '([0-9]+)', 1), '') AS INTEGER) AS price,
  CAST(accommodates AS VARCHAR) AS accommodates, amenities, description FROM lr)
SELECT avg(price) AS avg_price, count(price) AS n_priced FROM ver

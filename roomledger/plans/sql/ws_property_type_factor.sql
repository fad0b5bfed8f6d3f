WITH lr AS (SELECT * FROM listings_a UNION ALL BY NAME SELECT * FROM listings_b),
loc AS (
  SELECT DISTINCT id, country, coalesce(city, 'Veldhaven') AS city, neighbourhood_cleansed AS neighborhood FROM listings_a
  UNION ALL
  SELECT DISTINCT id, coalesce(nullif(regexp_extract(host_location, '\b(Castemar)\b', 1), ''), 'Castemar') AS country,
         coalesce(nullif(regexp_extract(host_location, '\b(Sarossa)\b', 1), ''), 'Sarossa') AS city,
         neighbourhood_cleansed AS neighborhood FROM listings_b),
ver AS (SELECT DISTINCT id AS listing_id, name, property_type, room_type, TRY_CAST(nullif(regexp_extract(price, '([0-9]+)', 1), '') AS INTEGER) AS price,
  CAST(accommodates AS VARCHAR) AS accommodates, amenities, description FROM lr),
x AS (SELECT DISTINCT l.country, l.city, v.property_type, v.listing_id, v.name, v.room_type, v.price, v.accommodates, v.amenities, v.description
      FROM ver v JOIN loc l ON l.id = v.listing_id WHERE l.city = 'Veldhaven')
SELECT country, city, property_type, avg(price) AS avg_price FROM x GROUP BY country, city, property_type

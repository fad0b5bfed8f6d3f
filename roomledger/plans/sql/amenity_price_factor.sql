WITH p AS (SELECT id, CASE WHEN regexp_matches(price, '[0-9]') THEN TRY_CAST(TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(38,6)) AS INTEGER) END AS price, amenities FROM listings_a UNION SELECT id, CASE WHEN regexp_matches(price, '[0-9]') THEN TRY_CAST(TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(38,6)) AS INTEGER) END AS price, amenities FROM listings_b),
city AS (
  SELECT id, coalesce(city, 'Veldhaven') AS city FROM listings_a
  UNION
  SELECT id, coalesce(nullif(regexp_extract(host_location, '\b(Sarossa)\b', 1), ''), 'Sarossa') FROM listings_b),
o AS (SELECT row_number() OVER () AS offer, city, price, from_json(amenities, '["VARCHAR"]') AS names
      FROM p JOIN city USING (id) WHERE price IS NOT NULL AND amenities IS NOT NULL AND json_valid(amenities) AND json_type(amenities) = 'ARRAY'),
k AS (SELECT DISTINCT city, unnest(names) AS amenity FROM o)
SELECT k.city, k.amenity, count(*) FILTER (list_contains(names, amenity)) AS offers_with,
  count(*) FILTER (NOT list_contains(names, amenity)) AS offers_without,
  avg(price) FILTER (list_contains(names, amenity)) AS avg_with, avg(price) FILTER (NOT list_contains(names, amenity)) AS avg_without
FROM k JOIN o ON o.city = k.city WHERE amenity IS NOT NULL GROUP BY k.city, k.amenity

WITH lr AS (SELECT * FROM listings_a UNION ALL BY NAME SELECT * FROM listings_b),
loc AS (
  SELECT DISTINCT id, country, coalesce(city, 'Veldhaven') AS city, neighbourhood_cleansed AS neighborhood FROM listings_a
  UNION ALL
  SELECT DISTINCT id, coalesce(nullif(regexp_extract(host_location, '\b(Castemar)\b', 1), ''), 'Castemar') AS country,
         coalesce(nullif(regexp_extract(host_location, '\b(Sarossa)\b', 1), ''), 'Sarossa') AS city,
         neighbourhood_cleansed AS neighborhood FROM listings_b),
m AS (SELECT DISTINCT * FROM loc WHERE city = 'Veldhaven'),
f AS (SELECT m.country, m.city, m.neighborhood, CASE WHEN count(DISTINCT host_is_superhost) = 1 THEN min(host_is_superhost) END AS superhost
      FROM m JOIN lr ON lr.id = m.id GROUP BY ALL),
v AS (SELECT DISTINCT id, name, property_type, room_type, TRY_CAST(nullif(regexp_extract(price, '([0-9]+)', 1), '') AS INTEGER) AS price,
        accommodates, amenities, description FROM lr),
a AS (SELECT m.country, m.city, m.neighborhood, avg(price) AS avg_price FROM m JOIN v ON v.id = m.id GROUP BY ALL)
SELECT f.country, f.city, f.neighborhood, superhost, avg_price
FROM f JOIN a ON f.country IS NOT DISTINCT FROM a.country AND f.city = a.city AND f.neighborhood IS NOT DISTINCT FROM a.neighborhood
WHERE superhost IN ('t', 'f')

WITH loc AS (
  SELECT DISTINCT id, country, coalesce(city, 'Veldhaven') AS city, neighbourhood_cleansed AS neighborhood FROM listings_a
  UNION ALL
  SELECT DISTINCT id, coalesce(nullif(regexp_extract(host_location, '\b(Castemar)\b', 1), ''), 'Castemar') AS country,
         coalesce(nullif(regexp_extract(host_location, '\b(Sarossa)\b', 1), ''), 'Sarossa') AS city,
         neighbourhood_cleansed AS neighborhood FROM listings_b),
r AS (SELECT DISTINCT id, listing_id, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS d FROM (SELECT DISTINCT * FROM guest_reviews) WHERE CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END IS NOT NULL)
SELECT l.country, l.city, year(r.d) AS year, month(r.d) AS month, count(DISTINCT r.id) AS reviews, count(DISTINCT r.listing_id) AS listings
FROM r JOIN loc l ON l.id = r.listing_id GROUP BY ALL

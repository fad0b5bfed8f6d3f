WITH ld AS (SELECT listing_id, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date, max(CASE WHEN available = 'f' THEN 1 ELSE 0 END) AS booked
  FROM calendar_days WHERE CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END IS NOT NULL GROUP BY listing_id, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END),
loc AS (
  SELECT DISTINCT id, country, coalesce(city, 'Veldhaven') AS city, neighbourhood_cleansed AS neighborhood FROM listings_a
  UNION ALL
  SELECT DISTINCT id, coalesce(nullif(regexp_extract(host_location, '\b(Castemar)\b', 1), ''), 'Castemar') AS country,
         coalesce(nullif(regexp_extract(host_location, '\b(Sarossa)\b', 1), ''), 'Sarossa') AS city,
         neighbourhood_cleansed AS neighborhood FROM listings_b)
SELECT l.country, l.city, l.neighborhood, year(d.date) AS year, month(d.date) AS month, count(*) AS listing_days,
  CAST(sum(booked) AS BIGINT) AS booked_days, CAST(sum(booked) AS DOUBLE) / count(*) AS occupancy
FROM ld d JOIN (SELECT DISTINCT * FROM loc) l ON l.id = d.listing_id GROUP BY ALL

WITH lr AS (SELECT * FROM listings_a UNION ALL BY NAME SELECT * FROM listings_b),
loc AS (
  SELECT DISTINCT id, country, coalesce(city, 'Veldhaven') AS city, neighbourhood_cleansed AS neighborhood FROM listings_a
  UNION ALL
  SELECT DISTINCT id, coalesce(nullif(regexp_extract(host_location, '\b(Castemar)\b', 1), ''), 'Castemar') AS country,
         coalesce(nullif(regexp_extract(host_location, '\b(Sarossa)\b', 1), ''), 'Sarossa') AS city,
         neighbourhood_cleansed AS neighborhood FROM listings_b),
tdim AS (SELECT DISTINCT date_key AS time_id, full_date AS date, day_num_in_month AS day, month_name AS month, year FROM date_rows),
ver AS (SELECT DISTINCT id AS listing_id, name, property_type, room_type, TRY_CAST(nullif(regexp_extract(price, '([0-9]+)', 1), '') AS INTEGER) AS price,
  CAST(accommodates AS VARCHAR) AS accommodates, amenities, description FROM lr),
cal AS (SELECT DISTINCT listing_id, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date, available FROM calendar_days WHERE CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END IS NOT NULL),
prof AS (SELECT DISTINCT id, minimum_nights, maximum_nights, instant_bookable FROM lr),
hosts AS (SELECT DISTINCT id, host_name, host_is_superhost, host_response_time FROM lr),
bf AS (
  SELECT c.listing_id, c.date, c.available, p.minimum_nights, p.maximum_nights, p.instant_bookable,
         h.host_name, h.host_is_superhost, h.host_response_time, l.country, l.city, l.neighborhood,
         v.price AS sale_total, v.name, v.property_type, v.room_type, v.accommodates, v.amenities, v.description,
         coalesce(t.year, year(c.date)) AS year, t.month AS month_name, day(c.date) AS day
  FROM cal c JOIN prof p ON p.id = c.listing_id JOIN hosts h ON h.id = c.listing_id
  JOIN loc l ON l.id = c.listing_id JOIN ver v ON v.listing_id = c.listing_id
  LEFT JOIN tdim t ON t.date = c.date
  WHERE l.country IS NOT NULL AND l.city IS NOT NULL AND l.neighborhood IS NOT NULL)
SELECT listing_id, sale_total AS price, month_name AS month, year, minimum_nights, maximum_nights, instant_bookable,
       CAST(sum(sale_total) AS BIGINT) AS total_revenue
FROM bf WHERE available = 'f'
GROUP BY listing_id, sale_total, month_name, year, minimum_nights, maximum_nights, instant_bookable

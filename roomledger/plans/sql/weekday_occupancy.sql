WITH ld AS (SELECT listing_id, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
    max(CASE WHEN available = 'f' THEN 1 ELSE 0 END) AS booked
  FROM calendar_days GROUP BY ALL),
loc AS (
  SELECT id, country, coalesce(city, 'Veldhaven') AS city FROM listings_a
  UNION ALL
  SELECT id, coalesce(nullif(regexp_extract(host_location, '\b(Castemar)\b', 1), ''), 'Castemar') AS country,
         coalesce(nullif(regexp_extract(host_location, '\b(Sarossa)\b', 1), ''), 'Sarossa') AS city FROM listings_b)
SELECT l.country, l.city, isodow(d.date) AS iso_weekday, count(*) AS listing_days,
  CAST(sum(d.booked) AS BIGINT) AS booked_days, CAST(sum(d.booked) AS DOUBLE) / count(*) AS occupancy
FROM ld d JOIN (SELECT DISTINCT * FROM loc) l ON l.id = d.listing_id WHERE d.date IS NOT NULL GROUP BY ALL

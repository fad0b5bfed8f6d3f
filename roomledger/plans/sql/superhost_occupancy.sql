WITH ld AS (SELECT listing_id, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
    max(CASE WHEN available = 'f' THEN 1 ELSE 0 END) AS booked
  FROM calendar_days GROUP BY ALL),
flags AS (SELECT DISTINCT id, host_is_superhost FROM (
  SELECT id, host_is_superhost FROM listings_a UNION ALL SELECT id, host_is_superhost FROM listings_b))
SELECT f.host_is_superhost, year(d.date) AS year, month(d.date) AS month, count(*) AS listing_days,
  CAST(sum(d.booked) AS BIGINT) AS booked_days, CAST(sum(d.booked) AS DOUBLE) / count(*) AS occupancy
FROM ld d JOIN flags f ON f.id = d.listing_id WHERE d.date IS NOT NULL GROUP BY ALL

WITH b AS (SELECT DISTINCT * FROM calendar_days WHERE available = 'f'),
d AS (SELECT listing_id,
    CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
    CASE WHEN regexp_matches(price, '[0-9]') THEN TRY_CAST(TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(38,6)) AS INTEGER) END AS nightly
  FROM b),
loc AS (
  SELECT id, coalesce(city, 'Veldhaven') AS city FROM listings_a
  UNION ALL
  SELECT id, coalesce(nullif(regexp_extract(host_location, '\b(Sarossa)\b', 1), ''), 'Sarossa') AS city FROM listings_b),
kinds AS (SELECT id, room_type FROM listings_a UNION ALL SELECT id, room_type FROM listings_b),
attrs AS (SELECT DISTINCT l.id, l.city, k.room_type FROM loc l JOIN kinds k ON l.id = k.id)
SELECT a.city, a.room_type, year(d.date) AS year, month(d.date) AS month, count(*) AS booked_nights,
  CAST(sum(d.nightly) AS BIGINT) AS revenue,
  CASE WHEN count(d.nightly) > 0 THEN CAST(sum(d.nightly) AS DOUBLE) / count(d.nightly) END AS avg_nightly_price
FROM d JOIN attrs a ON a.id = d.listing_id WHERE d.date IS NOT NULL GROUP BY ALL

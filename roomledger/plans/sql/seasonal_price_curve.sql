WITH n AS (SELECT listing_id AS id, month(CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END) AS month, CASE WHEN regexp_matches(price, '[0-9]') THEN TRY_CAST(TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(38,6)) AS INTEGER) END AS price FROM (SELECT DISTINCT * FROM calendar_days WHERE available = 'f')),
p AS (SELECT id, CASE WHEN regexp_matches(price, '[0-9]') THEN TRY_CAST(TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(38,6)) AS INTEGER) END AS price FROM listings_a UNION SELECT id, CASE WHEN regexp_matches(price, '[0-9]') THEN TRY_CAST(TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(38,6)) AS INTEGER) END AS price FROM listings_b),
s AS (SELECT id, avg(price) AS scraped FROM p WHERE price IS NOT NULL GROUP BY id),
city AS (
  SELECT id, coalesce(city, 'Veldhaven') AS city FROM listings_a
  UNION
  SELECT id, coalesce(nullif(regexp_extract(host_location, '\b(Sarossa)\b', 1), ''), 'Sarossa') FROM listings_b)
SELECT city, CAST(month AS INTEGER) AS month, count(*) AS nights, avg(price) AS avg_booked_price, avg(scraped) AS avg_scraped_price,
  avg(price) / nullif(avg(scraped), 0) AS ratio
FROM n JOIN s USING (id) JOIN city USING (id) WHERE month IS NOT NULL AND price IS NOT NULL GROUP BY city, month

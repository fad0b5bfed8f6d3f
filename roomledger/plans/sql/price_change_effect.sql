WITH feed AS (SELECT DISTINCT listing_id, effective_date,
    CASE WHEN regexp_matches(price, '[0-9]') THEN TRY_CAST(TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(38,6)) AS INTEGER) END AS price
  FROM listing_updates),
f AS (SELECT * FROM feed WHERE listing_id IS NOT NULL AND effective_date IS NOT NULL AND price IS NOT NULL),
scraped AS (SELECT id, CASE WHEN regexp_matches(price, '[0-9]') THEN TRY_CAST(TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(38,6)) AS INTEGER) END AS p
  FROM (SELECT id, price FROM listings_a UNION ALL SELECT id, price FROM listings_b)),
base AS (SELECT id, min(p) AS base FROM scraped WHERE p IS NOT NULL GROUP BY id HAVING count(DISTINCT p) = 1),
seq AS (SELECT f.listing_id, f.effective_date, f.price,
    coalesce(lag(f.price) OVER (PARTITION BY f.listing_id ORDER BY f.effective_date, f.price), b.base) AS prev
  FROM f LEFT JOIN base b ON b.id = f.listing_id),
ev AS (SELECT listing_id, effective_date, CASE WHEN price > prev THEN 'up' ELSE 'down' END AS direction
  FROM seq WHERE prev IS NOT NULL AND price <> prev),
ld AS (SELECT listing_id, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, max(CASE WHEN available = 'f' THEN 1 ELSE 0 END) AS booked
  FROM calendar_days WHERE regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') AND try_strptime(date, '%Y-%m-%d') IS NOT NULL GROUP BY ALL),
sums AS (SELECT e.direction,
    sum(CASE WHEN d.date < e.effective_date THEN 1 ELSE 0 END) AS days_before,
    sum(CASE WHEN d.date < e.effective_date THEN d.booked ELSE 0 END) AS booked_before,
    sum(CASE WHEN d.date >= e.effective_date THEN 1 ELSE 0 END) AS days_after,
    sum(CASE WHEN d.date >= e.effective_date THEN d.booked ELSE 0 END) AS booked_after
  FROM ev e JOIN ld d ON d.listing_id = e.listing_id
    AND d.date >= e.effective_date - INTERVAL 30 DAY AND d.date < e.effective_date + INTERVAL 30 DAY
  GROUP BY e.direction),
counts AS (SELECT direction, count(*) AS changes FROM ev GROUP BY direction)
SELECT c.direction, c.changes,
  CAST(coalesce(s.days_before, 0) AS BIGINT) AS days_before, CAST(coalesce(s.booked_before, 0) AS BIGINT) AS booked_before,
  CASE WHEN coalesce(s.days_before, 0) > 0 THEN CAST(s.booked_before AS DOUBLE) / s.days_before END AS occupancy_before,
  CAST(coalesce(s.days_after, 0) AS BIGINT) AS days_after, CAST(coalesce(s.booked_after, 0) AS BIGINT) AS booked_after,
  CASE WHEN coalesce(s.days_after, 0) > 0 THEN CAST(s.booked_after AS DOUBLE) / s.days_after END AS occupancy_after
FROM counts c LEFT JOIN sums s ON s.direction = c.direction

WITH rows AS (
  SELECT id, host_response_time, price, review_scores_rating FROM listings_a
  UNION ALL
  SELECT id, host_response_time, price, review_scores_rating FROM listings_b),
described AS (SELECT DISTINCT id AS listing_id, host_response_time,
    CASE WHEN regexp_matches(price, '[0-9]') THEN TRY_CAST(TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(38,6)) AS INTEGER) END AS price,
    review_scores_rating
  FROM rows),
factor AS (SELECT host_response_time, count(DISTINCT listing_id) AS listings, avg(price) AS avg_price,
    avg(review_scores_rating) AS avg_rating
  FROM described GROUP BY host_response_time),
ld AS (SELECT listing_id, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date,
    max(CASE WHEN available = 'f' THEN 1 ELSE 0 END) AS booked
  FROM calendar_days GROUP BY ALL),
times AS (SELECT DISTINCT listing_id, host_response_time FROM described),
occ AS (SELECT t.host_response_time, count(*) AS listing_days, CAST(sum(d.booked) AS BIGINT) AS booked_days
  FROM ld d JOIN times t ON t.listing_id = d.listing_id WHERE d.date IS NOT NULL GROUP BY t.host_response_time)
SELECT f.host_response_time, f.listings, f.avg_price, f.avg_rating,
  CAST(coalesce(o.listing_days, 0) AS BIGINT) AS listing_days, CAST(coalesce(o.booked_days, 0) AS BIGINT) AS booked_days,
  CASE WHEN o.listing_days > 0 THEN CAST(o.booked_days AS DOUBLE) / o.listing_days END AS occupancy
FROM factor f LEFT JOIN occ o ON f.host_response_time IS NOT DISTINCT FROM o.host_response_time

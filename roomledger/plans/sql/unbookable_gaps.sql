WITH c AS (
  SELECT listing_id, CAST(try_strptime(date, '%Y-%m-%d') AS DATE) AS date, available, minimum_nights,
         CAST(trunc(TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(18, 2))) AS BIGINT) AS price
  FROM calendar_days WHERE regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')),
b AS (SELECT DISTINCT listing_id, date FROM c WHERE available = 'f'),
f AS (SELECT listing_id, date, min(price) AS price FROM c WHERE date IS NOT NULL GROUP BY ALL HAVING bool_or(available = 't') AND NOT coalesce(bool_or(available = 'f'), false)),
m AS (SELECT listing_id, date, min(minimum_nights) AS minimum_nights FROM c GROUP BY ALL),
s AS (SELECT f.listing_id, f.date AS start_date, (SELECT min(b2.date) FROM b b2 WHERE b2.listing_id = f.listing_id AND b2.date > f.date) AS booked_again
      FROM f JOIN b ON b.listing_id = f.listing_id AND b.date = f.date - 1),
g AS (SELECT s.listing_id, s.start_date, s.booked_again, count(*) AS nights, sum(coalesce(f.price, 0)) AS lost_revenue
      FROM s JOIN f ON f.listing_id = s.listing_id AND f.date >= s.start_date AND f.date < s.booked_again GROUP BY ALL)
SELECT g.listing_id, start_date, booked_again - 1 AS end_date, CAST(nights AS INTEGER) AS nights, CAST(m.minimum_nights AS INTEGER) AS minimum_nights, CAST(lost_revenue AS BIGINT) AS lost_revenue
FROM g JOIN m ON m.listing_id = g.listing_id AND m.date = g.start_date
WHERE nights = booked_again - start_date AND nights < m.minimum_nights

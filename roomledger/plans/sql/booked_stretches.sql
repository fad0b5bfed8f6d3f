WITH d AS (SELECT DISTINCT listing_id, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date FROM calendar_days WHERE available = 'f'),
s AS (SELECT * FROM d a WHERE date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d b WHERE b.listing_id = a.listing_id AND b.date = a.date - 1)),
e AS (SELECT * FROM d a WHERE date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM d b WHERE b.listing_id = a.listing_id AND b.date = a.date + 1))
SELECT s.listing_id, s.date AS start_date, min(e.date) AS end_date, CAST(min(e.date) - s.date + 1 AS INTEGER) AS nights
FROM s JOIN e ON e.listing_id = s.listing_id AND e.date >= s.date GROUP BY s.listing_id, s.date

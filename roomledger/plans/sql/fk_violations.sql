WITH tdim AS (SELECT DISTINCT date_key AS time_id, full_date AS date, day_num_in_month AS day, month_name AS month, year FROM date_rows),
ids AS (SELECT DISTINCT id FROM (SELECT id FROM listings_a UNION ALL SELECT id FROM listings_b))
SELECT 'calendar.listing' AS relationship, count(*) AS rows, count(*) FILTER (WHERE ids.id IS NULL) AS orphans
  FROM calendar_days c LEFT JOIN ids ON ids.id = c.listing_id
UNION ALL SELECT 'review.listing', count(*), count(*) FILTER (WHERE ids.id IS NULL)
  FROM guest_reviews r LEFT JOIN ids ON ids.id = r.listing_id
UNION ALL SELECT 'review.date', count(*), count(*) FILTER (WHERE t.date IS NULL)
  FROM guest_reviews r LEFT JOIN (SELECT DISTINCT date FROM tdim) t ON t.date = CASE WHEN regexp_matches(r.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(r.date, '%Y-%m-%d') AS DATE) END
UNION ALL SELECT 'calendar.date', count(*), count(*) FILTER (WHERE t.date IS NULL)
  FROM calendar_days c LEFT JOIN (SELECT DISTINCT date FROM tdim) t ON t.date = CASE WHEN regexp_matches(c.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(c.date, '%Y-%m-%d') AS DATE) END

WITH tdim AS (SELECT DISTINCT date_key AS time_id, full_date AS date, day_num_in_month AS day, month_name AS month, year FROM date_rows)
SELECT r.id, r.listing_id, t.time_id, t.month, t.year FROM guest_reviews r JOIN tdim t ON t.date = CASE WHEN regexp_matches(r.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(r.date, '%Y-%m-%d') AS DATE) END

WITH lr AS (SELECT * FROM listings_a UNION ALL BY NAME SELECT * FROM listings_b),
tdim AS (SELECT DISTINCT date_key AS time_id, full_date AS date, day_num_in_month AS day, month_name AS month, year FROM date_rows),
rv AS (SELECT DISTINCT * FROM guest_reviews),
rvd AS (SELECT rv.*, t.time_id, t.date AS review_date FROM rv JOIN tdim t ON t.date = CASE WHEN regexp_matches(rv.date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(rv.date, '%Y-%m-%d') AS DATE) END),
ld AS (SELECT DISTINCT * EXCLUDE (source) FROM (SELECT *, 'x' AS source FROM lr)),
rf AS (
  SELECT r.id AS review_id, r.listing_id, r.review_date AS date, r.time_id, r.reviewer_id, r.reviewer_name,
         CAST(trunc(l.review_scores_accuracy) AS INTEGER) AS acc_raw,
         CAST(trunc(l.review_scores_communication) AS INTEGER) AS com_raw,
         CAST(trunc(l.review_scores_rating) AS INTEGER) AS rat_raw,
         l.name, TRY_CAST(nullif(regexp_extract(l.price, '([0-9]+)', 1), '') AS INTEGER) AS price_int
  FROM rvd r JOIN ld l ON l.id = r.listing_id),
g AS (SELECT listing_id, count(*) AS reviews, round(avg(acc_raw)) AS acc, round(avg(com_raw)) AS com, round(avg(rat_raw)) AS rat
      FROM rf GROUP BY listing_id),
r AS (SELECT *, rank() OVER (ORDER BY reviews DESC) AS rank FROM g WHERE acc = 10 AND com = 10 AND rat = 100)
SELECT listing_id, reviews, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 10

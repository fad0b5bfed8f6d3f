WITH lr AS (SELECT * FROM listings_a UNION ALL BY NAME SELECT * FROM listings_b)
SELECT id, host_is_superhost,
  CASE host_is_superhost WHEN 't' THEN 'Superhost' WHEN 'f' THEN 'Not superhost' END AS superhost_label,
  instant_bookable,
  CASE instant_bookable WHEN 't' THEN 'Instant bookable' WHEN 'f' THEN 'Not instant bookable' END AS instant_label FROM lr

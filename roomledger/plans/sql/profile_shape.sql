SELECT 'listings_a' AS table_name, count(*) AS rows, 24 AS columns, count(DISTINCT id) AS distinct_first FROM listings_a
UNION ALL
SELECT 'listings_b' AS table_name, count(*) AS rows, 23 AS columns, count(DISTINCT id) AS distinct_first FROM listings_b
UNION ALL
SELECT 'calendar_days' AS table_name, count(*) AS rows, 7 AS columns, count(DISTINCT listing_id) AS distinct_first FROM calendar_days
UNION ALL
SELECT 'guest_reviews' AS table_name, count(*) AS rows, 6 AS columns, count(DISTINCT listing_id) AS distinct_first FROM guest_reviews
UNION ALL
SELECT 'date_rows' AS table_name, count(*) AS rows, 5 AS columns, count(DISTINCT date_key) AS distinct_first FROM date_rows
UNION ALL
SELECT 'host_updates' AS table_name, count(*) AS rows, 5 AS columns, count(DISTINCT host_id) AS distinct_first FROM host_updates
UNION ALL
SELECT 'listing_updates' AS table_name, count(*) AS rows, 9 AS columns, count(DISTINCT listing_id) AS distinct_first FROM listing_updates

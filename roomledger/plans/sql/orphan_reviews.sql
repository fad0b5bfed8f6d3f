SELECT DISTINCT id, listing_id, date, reviewer_id FROM (SELECT DISTINCT * FROM guest_reviews) r
WHERE listing_id NOT IN (SELECT id FROM listings_a UNION ALL SELECT id FROM listings_b)

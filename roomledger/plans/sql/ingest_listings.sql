WITH a AS (SELECT 'a' AS source, * FROM listings_a UNION ALL BY NAME SELECT 'b' AS source, * FROM listings_b)
SELECT source, id, name, host_id, host_name, host_is_superhost, host_response_time, country, city, host_location, neighbourhood_cleansed,
  property_type, room_type, accommodates, amenities, description, price, TRY_CAST(nullif(regexp_extract(price, '([0-9]+)', 1), '') AS INTEGER) AS price_int, minimum_nights, maximum_nights,
  instant_bookable, review_scores_rating, review_scores_accuracy, review_scores_communication
FROM a WHERE id IS NOT NULL AND (price IS NULL OR TRY_CAST(nullif(regexp_extract(price, '([0-9]+)', 1), '') AS INTEGER) IS NOT NULL)

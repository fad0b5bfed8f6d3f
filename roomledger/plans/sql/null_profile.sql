SELECT 'listings_a' AS table_name, 'id' AS column_name, count(*) AS rows, count(*) - count(id) AS nulls FROM listings_a
UNION ALL
SELECT 'listings_a' AS table_name, 'listing_url' AS column_name, count(*) AS rows, count(*) - count(listing_url) AS nulls FROM listings_a
UNION ALL
SELECT 'listings_a' AS table_name, 'last_scraped' AS column_name, count(*) AS rows, count(*) - count(last_scraped) AS nulls FROM listings_a
UNION ALL
SELECT 'listings_a' AS table_name, 'name' AS column_name, count(*) AS rows, count(*) - count(name) AS nulls FROM listings_a
UNION ALL
SELECT 'listings_a' AS table_name, 'description' AS column_name, count(*) AS rows, count(*) - count(description) AS nulls FROM listings_a
UNION ALL
SELECT 'listings_a' AS table_name, 'host_id' AS column_name, count(*) AS rows, count(*) - count(host_id) AS nulls FROM listings_a
UNION ALL
SELECT 'listings_a' AS table_name, 'host_name' AS column_name, count(*) AS rows, count(*) - count(host_name) AS nulls FROM listings_a
UNION ALL
SELECT 'listings_a' AS table_name, 'host_is_superhost' AS column_name, count(*) AS rows, count(*) - count(host_is_superhost) AS nulls FROM listings_a
UNION ALL
SELECT 'listings_a' AS table_name, 'host_response_time' AS column_name, count(*) AS rows, count(*) - count(host_response_time) AS nulls FROM listings_a
UNION ALL
SELECT 'listings_a' AS table_name, 'country' AS column_name, count(*) AS rows, count(*) - count(country) AS nulls FROM listings_a
UNION ALL
SELECT 'listings_a' AS table_name, 'city' AS column_name, count(*) AS rows, count(*) - count(city) AS nulls FROM listings_a
UNION ALL
SELECT 'listings_a' AS table_name, 'neighbourhood_cleansed' AS column_name, count(*) AS rows, count(*) - count(neighbourhood_cleansed) AS nulls FROM listings_a
UNION ALL
SELECT 'listings_a' AS table_name, 'property_type' AS column_name, count(*) AS rows, count(*) - count(property_type) AS nulls FROM listings_a
UNION ALL
SELECT 'listings_a' AS table_name, 'room_type' AS column_name, count(*) AS rows, count(*) - count(room_type) AS nulls FROM listings_a
UNION ALL
SELECT 'listings_a' AS table_name, 'accommodates' AS column_name, count(*) AS rows, count(*) - count(accommodates) AS nulls FROM listings_a
UNION ALL
SELECT 'listings_a' AS table_name, 'amenities' AS column_name, count(*) AS rows, count(*) - count(amenities) AS nulls FROM listings_a
UNION ALL
SELECT 'listings_a' AS table_name, 'price' AS column_name, count(*) AS rows, count(*) - count(price) AS nulls FROM listings_a
UNION ALL
SELECT 'listings_a' AS table_name, 'minimum_nights' AS column_name, count(*) AS rows, count(*) - count(minimum_nights) AS nulls FROM listings_a
UNION ALL
SELECT 'listings_a' AS table_name, 'maximum_nights' AS column_name, count(*) AS rows, count(*) - count(maximum_nights) AS nulls FROM listings_a
UNION ALL
SELECT 'listings_a' AS table_name, 'instant_bookable' AS column_name, count(*) AS rows, count(*) - count(instant_bookable) AS nulls FROM listings_a
UNION ALL
SELECT 'listings_a' AS table_name, 'number_of_reviews' AS column_name, count(*) AS rows, count(*) - count(number_of_reviews) AS nulls FROM listings_a
UNION ALL
SELECT 'listings_a' AS table_name, 'review_scores_rating' AS column_name, count(*) AS rows, count(*) - count(review_scores_rating) AS nulls FROM listings_a
UNION ALL
SELECT 'listings_a' AS table_name, 'review_scores_accuracy' AS column_name, count(*) AS rows, count(*) - count(review_scores_accuracy) AS nulls FROM listings_a
UNION ALL
SELECT 'listings_a' AS table_name, 'review_scores_communication' AS column_name, count(*) AS rows, count(*) - count(review_scores_communication) AS nulls FROM listings_a
UNION ALL
SELECT 'listings_b' AS table_name, 'id' AS column_name, count(*) AS rows, count(*) - count(id) AS nulls FROM listings_b
UNION ALL
SELECT 'listings_b' AS table_name, 'listing_url' AS column_name, count(*) AS rows, count(*) - count(listing_url) AS nulls FROM listings_b
UNION ALL
SELECT 'listings_b' AS table_name, 'last_scraped' AS column_name, count(*) AS rows, count(*) - count(last_scraped) AS nulls FROM listings_b
UNION ALL
SELECT 'listings_b' AS table_name, 'name' AS column_name, count(*) AS rows, count(*) - count(name) AS nulls FROM listings_b
UNION ALL
SELECT 'listings_b' AS table_name, 'description' AS column_name, count(*) AS rows, count(*) - count(description) AS nulls FROM listings_b
UNION ALL
SELECT 'listings_b' AS table_name, 'host_id' AS column_name, count(*) AS rows, count(*) - count(host_id) AS nulls FROM listings_b
UNION ALL
SELECT 'listings_b' AS table_name, 'host_name' AS column_name, count(*) AS rows, count(*) - count(host_name) AS nulls FROM listings_b
UNION ALL
SELECT 'listings_b' AS table_name, 'host_is_superhost' AS column_name, count(*) AS rows, count(*) - count(host_is_superhost) AS nulls FROM listings_b
UNION ALL
SELECT 'listings_b' AS table_name, 'host_response_time' AS column_name, count(*) AS rows, count(*) - count(host_response_time) AS nulls FROM listings_b
UNION ALL
SELECT 'listings_b' AS table_name, 'host_location' AS column_name, count(*) AS rows, count(*) - count(host_location) AS nulls FROM listings_b
UNION ALL
SELECT 'listings_b' AS table_name, 'neighbourhood_cleansed' AS column_name, count(*) AS rows, count(*) - count(neighbourhood_cleansed) AS nulls FROM listings_b
UNION ALL
SELECT 'listings_b' AS table_name, 'property_type' AS column_name, count(*) AS rows, count(*) - count(property_type) AS nulls FROM listings_b
UNION ALL
SELECT 'listings_b' AS table_name, 'room_type' AS column_name, count(*) AS rows, count(*) - count(room_type) AS nulls FROM listings_b
UNION ALL
SELECT 'listings_b' AS table_name, 'accommodates' AS column_name, count(*) AS rows, count(*) - count(accommodates) AS nulls FROM listings_b
UNION ALL
SELECT 'listings_b' AS table_name, 'amenities' AS column_name, count(*) AS rows, count(*) - count(amenities) AS nulls FROM listings_b
UNION ALL
SELECT 'listings_b' AS table_name, 'price' AS column_name, count(*) AS rows, count(*) - count(price) AS nulls FROM listings_b
UNION ALL
SELECT 'listings_b' AS table_name, 'minimum_nights' AS column_name, count(*) AS rows, count(*) - count(minimum_nights) AS nulls FROM listings_b
UNION ALL
SELECT 'listings_b' AS table_name, 'maximum_nights' AS column_name, count(*) AS rows, count(*) - count(maximum_nights) AS nulls FROM listings_b
UNION ALL
SELECT 'listings_b' AS table_name, 'instant_bookable' AS column_name, count(*) AS rows, count(*) - count(instant_bookable) AS nulls FROM listings_b
UNION ALL
SELECT 'listings_b' AS table_name, 'number_of_reviews' AS column_name, count(*) AS rows, count(*) - count(number_of_reviews) AS nulls FROM listings_b
UNION ALL
SELECT 'listings_b' AS table_name, 'review_scores_rating' AS column_name, count(*) AS rows, count(*) - count(review_scores_rating) AS nulls FROM listings_b
UNION ALL
SELECT 'listings_b' AS table_name, 'review_scores_accuracy' AS column_name, count(*) AS rows, count(*) - count(review_scores_accuracy) AS nulls FROM listings_b
UNION ALL
SELECT 'listings_b' AS table_name, 'review_scores_communication' AS column_name, count(*) AS rows, count(*) - count(review_scores_communication) AS nulls FROM listings_b
UNION ALL
SELECT 'calendar_days' AS table_name, 'listing_id' AS column_name, count(*) AS rows, count(*) - count(listing_id) AS nulls FROM calendar_days
UNION ALL
SELECT 'calendar_days' AS table_name, 'date' AS column_name, count(*) AS rows, count(*) - count(date) AS nulls FROM calendar_days
UNION ALL
SELECT 'calendar_days' AS table_name, 'available' AS column_name, count(*) AS rows, count(*) - count(available) AS nulls FROM calendar_days
UNION ALL
SELECT 'calendar_days' AS table_name, 'price' AS column_name, count(*) AS rows, count(*) - count(price) AS nulls FROM calendar_days
UNION ALL
SELECT 'calendar_days' AS table_name, 'adjusted_price' AS column_name, count(*) AS rows, count(*) - count(adjusted_price) AS nulls FROM calendar_days
UNION ALL
SELECT 'calendar_days' AS table_name, 'minimum_nights' AS column_name, count(*) AS rows, count(*) - count(minimum_nights) AS nulls FROM calendar_days
UNION ALL
SELECT 'calendar_days' AS table_name, 'maximum_nights' AS column_name, count(*) AS rows, count(*) - count(maximum_nights) AS nulls FROM calendar_days
UNION ALL
SELECT 'guest_reviews' AS table_name, 'listing_id' AS column_name, count(*) AS rows, count(*) - count(listing_id) AS nulls FROM guest_reviews
UNION ALL
SELECT 'guest_reviews' AS table_name, 'id' AS column_name, count(*) AS rows, count(*) - count(id) AS nulls FROM guest_reviews
UNION ALL
SELECT 'guest_reviews' AS table_name, 'date' AS column_name, count(*) AS rows, count(*) - count(date) AS nulls FROM guest_reviews
UNION ALL
SELECT 'guest_reviews' AS table_name, 'reviewer_id' AS column_name, count(*) AS rows, count(*) - count(reviewer_id) AS nulls FROM guest_reviews
UNION ALL
SELECT 'guest_reviews' AS table_name, 'reviewer_name' AS column_name, count(*) AS rows, count(*) - count(reviewer_name) AS nulls FROM guest_reviews
UNION ALL
SELECT 'guest_reviews' AS table_name, 'comments' AS column_name, count(*) AS rows, count(*) - count(comments) AS nulls FROM guest_reviews
UNION ALL
SELECT 'host_updates' AS table_name, 'host_id' AS column_name, count(*) AS rows, count(*) - count(host_id) AS nulls FROM host_updates
UNION ALL
SELECT 'host_updates' AS table_name, 'host_name' AS column_name, count(*) AS rows, count(*) - count(host_name) AS nulls FROM host_updates
UNION ALL
SELECT 'host_updates' AS table_name, 'host_is_superhost' AS column_name, count(*) AS rows, count(*) - count(host_is_superhost) AS nulls FROM host_updates
UNION ALL
SELECT 'host_updates' AS table_name, 'host_response_time' AS column_name, count(*) AS rows, count(*) - count(host_response_time) AS nulls FROM host_updates
UNION ALL
SELECT 'host_updates' AS table_name, 'updated_at' AS column_name, count(*) AS rows, count(*) - count(updated_at) AS nulls FROM host_updates
UNION ALL
SELECT 'listing_updates' AS table_name, 'listing_id' AS column_name, count(*) AS rows, count(*) - count(listing_id) AS nulls FROM listing_updates
UNION ALL
SELECT 'listing_updates' AS table_name, 'name' AS column_name, count(*) AS rows, count(*) - count(name) AS nulls FROM listing_updates
UNION ALL
SELECT 'listing_updates' AS table_name, 'property_type' AS column_name, count(*) AS rows, count(*) - count(property_type) AS nulls FROM listing_updates
UNION ALL
SELECT 'listing_updates' AS table_name, 'room_type' AS column_name, count(*) AS rows, count(*) - count(room_type) AS nulls FROM listing_updates
UNION ALL
SELECT 'listing_updates' AS table_name, 'price' AS column_name, count(*) AS rows, count(*) - count(price) AS nulls FROM listing_updates
UNION ALL
SELECT 'listing_updates' AS table_name, 'accommodates' AS column_name, count(*) AS rows, count(*) - count(accommodates) AS nulls FROM listing_updates
UNION ALL
SELECT 'listing_updates' AS table_name, 'amenities' AS column_name, count(*) AS rows, count(*) - count(amenities) AS nulls FROM listing_updates
UNION ALL
SELECT 'listing_updates' AS table_name, 'description' AS column_name, count(*) AS rows, count(*) - count(description) AS nulls FROM listing_updates
UNION ALL
SELECT 'listing_updates' AS table_name, 'effective_date' AS column_name, count(*) AS rows, count(*) - count(effective_date) AS nulls FROM listing_updates

WITH lr AS (SELECT * FROM listings_a UNION ALL BY NAME SELECT * FROM listings_b)
SELECT id, name, host_id, country, city, host_location, neighbourhood_cleansed, price, TRY_CAST(nullif(regexp_extract(price, '([0-9]+)', 1), '') AS INTEGER) AS price_int, review_scores_rating FROM lr

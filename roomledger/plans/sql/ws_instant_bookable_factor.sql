WITH lr AS (SELECT * FROM listings_a UNION ALL BY NAME SELECT * FROM listings_b),
d AS (SELECT DISTINCT * EXCLUDE (source) FROM (SELECT *, 'x' AS source FROM lr))
SELECT neighbourhood_cleansed AS neighborhood, instant_bookable, avg(TRY_CAST(nullif(regexp_extract(price, '([0-9]+)', 1), '') AS INTEGER)) AS avg_price, avg(review_scores_rating) AS avg_rating
FROM d GROUP BY neighbourhood_cleansed, instant_bookable

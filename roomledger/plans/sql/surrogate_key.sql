SELECT row_number() OVER (ORDER BY CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END NULLS LAST, id) AS review_key, id, listing_id FROM (SELECT DISTINCT * FROM guest_reviews)

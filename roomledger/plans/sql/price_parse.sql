WITH lr AS (SELECT * FROM listings_a UNION ALL BY NAME SELECT * FROM listings_b) SELECT id, price, TRY_CAST(nullif(regexp_extract(price, '([0-9]+)', 1), '') AS INTEGER) AS price_first, CASE WHEN regexp_matches(price, '[0-9]') THEN TRY_CAST(TRY_CAST(replace(replace(price, '$', ''), ',', '') AS DECIMAL(38,6)) AS INTEGER) END AS price_full FROM lr

SELECT 'listings_a' AS table_name, CAST(k AS BIGINT) AS key_value, n_rows, n_distinct FROM
  (SELECT id AS k, count(*) AS n_rows FROM listings_a GROUP BY id HAVING count(*) >= 2) a
  JOIN (SELECT id AS k, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM listings_a) GROUP BY id) b USING (k)
UNION ALL
SELECT 'listings_b' AS table_name, CAST(k AS BIGINT) AS key_value, n_rows, n_distinct FROM
  (SELECT id AS k, count(*) AS n_rows FROM listings_b GROUP BY id HAVING count(*) >= 2) a
  JOIN (SELECT id AS k, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM listings_b) GROUP BY id) b USING (k)
UNION ALL
SELECT 'guest_reviews' AS table_name, CAST(k AS BIGINT) AS key_value, n_rows, n_distinct FROM
  (SELECT id AS k, count(*) AS n_rows FROM guest_reviews GROUP BY id HAVING count(*) >= 2) a
  JOIN (SELECT id AS k, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM guest_reviews) GROUP BY id) b USING (k)
UNION ALL
SELECT 'date_rows' AS table_name, CAST(k AS BIGINT) AS key_value, n_rows, n_distinct FROM
  (SELECT date_key AS k, count(*) AS n_rows FROM date_rows GROUP BY date_key HAVING count(*) >= 2) a
  JOIN (SELECT date_key AS k, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM date_rows) GROUP BY date_key) b USING (k)

SELECT 'host_updates' AS feed, CAST(host_id AS BIGINT) AS key_id, count(*) AS n_rows FROM (SELECT DISTINCT * FROM host_updates) GROUP BY host_id HAVING count(*) >= 2
UNION ALL
SELECT 'listing_updates', CAST(listing_id AS BIGINT), count(*) FROM (SELECT DISTINCT * FROM listing_updates) GROUP BY listing_id HAVING count(*) >= 2

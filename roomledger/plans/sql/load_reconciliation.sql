WITH lr AS (SELECT * FROM listings_a UNION ALL BY NAME SELECT * FROM listings_b),
place AS (
  SELECT DISTINCT id, country, coalesce(city, 'Veldhaven') AS city, neighbourhood_cleansed AS neighborhood FROM listings_a
  UNION ALL
  SELECT DISTINCT id, 'Castemar', 'Sarossa', neighbourhood_cleansed FROM listings_b),
located AS (SELECT id, count(*) AS n FROM place WHERE country IS NOT NULL AND city IS NOT NULL AND neighborhood IS NOT NULL GROUP BY id),
profile AS (SELECT id, count(DISTINCT (minimum_nights, maximum_nights, instant_bookable)) AS n FROM lr GROUP BY id),
host AS (SELECT id, count(DISTINCT (host_name, host_is_superhost, host_response_time)) AS n FROM lr GROUP BY id),
version AS (SELECT id, count(DISTINCT (name, property_type, room_type, TRY_CAST(nullif(regexp_extract(price, '([0-9]+)', 1), '') AS INTEGER), accommodates, amenities, description)) AS n FROM lr GROUP BY id),
scored AS (SELECT id, count(*) AS n FROM (SELECT DISTINCT * FROM lr) GROUP BY id),
cal AS (SELECT *, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(date, '%Y-%m-%d') END AS day,
               row_number() OVER (PARTITION BY listing_id, date, available) AS nth FROM calendar_days),
rev AS (SELECT *, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(date, '%Y-%m-%d') END AS day,
               row_number() OVER (PARTITION BY id) AS nth FROM guest_reviews),
fates AS (
  SELECT 'calendar_days' AS source, CASE WHEN day IS NULL THEN 'bad_date' WHEN nth > 1 THEN 'repeat' WHEN version.n IS NULL THEN 'unknown_listing'
         WHEN located.n IS NULL THEN 'no_location' ELSE 'loaded' END AS fate, located.n * profile.n * host.n * version.n AS makes
  FROM cal LEFT JOIN located ON located.id = listing_id LEFT JOIN profile ON profile.id = listing_id LEFT JOIN host ON host.id = listing_id LEFT JOIN version ON version.id = listing_id
  UNION ALL
  SELECT 'guest_reviews', CASE WHEN day IS NULL THEN 'bad_date' WHEN nth > 1 THEN 'repeat' WHEN scored.n IS NULL THEN 'unknown_listing'
         WHEN day NOT IN (SELECT full_date FROM date_rows) THEN 'unknown_day' ELSE 'loaded' END, scored.n
  FROM rev LEFT JOIN scored ON scored.id = listing_id)
SELECT source, fate, count(*) AS rows, CAST(coalesce(sum(makes) FILTER (fate = 'loaded'), 0) AS BIGINT) AS fact_rows FROM fates GROUP BY ALL

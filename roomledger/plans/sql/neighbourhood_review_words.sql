WITH place AS (
  SELECT DISTINCT id, coalesce(city, 'Veldhaven') AS city, neighbourhood_cleansed AS neighborhood FROM listings_a
  UNION
  SELECT id, coalesce(nullif(regexp_extract(host_location, '\b(Sarossa)\b', 1), ''), 'Sarossa'), neighbourhood_cleansed FROM listings_b),
word AS (SELECT DISTINCT id, listing_id, unnest(regexp_extract_all(lower(regexp_replace(comments, '<br ?/>', chr(10), 'gi')), '[\p{L}\p{M}]+')) AS word FROM guest_reviews),
here AS (SELECT city, neighborhood, word, count(DISTINCT word.id) AS reviews_here FROM word JOIN place ON place.id = listing_id GROUP BY ALL HAVING count(DISTINCT word.id) >= 20),
town AS (SELECT city, word, count(DISTINCT word.id) AS reviews_city FROM word JOIN place ON place.id = listing_id GROUP BY ALL)
SELECT city, neighborhood, word, reviews_here, reviews_city, reviews_here / reviews_city AS share,
       CAST(rank() OVER (PARTITION BY city, neighborhood ORDER BY reviews_here / reviews_city DESC) AS INTEGER) AS ranking
FROM here JOIN town USING (city, word) QUALIFY ranking <= 10

WITH visits AS (SELECT DISTINCT listing_id, reviewer_id FROM guest_reviews WHERE listing_id IS NOT NULL AND reviewer_id IS NOT NULL),
sizes AS (SELECT listing_id, count(*) AS guests FROM visits GROUP BY listing_id),
pairs AS (
  SELECT a.listing_id, b.listing_id AS other_listing_id, count(*) AS shared_guests
  FROM visits a JOIN visits b ON a.reviewer_id = b.reviewer_id AND a.listing_id <> b.listing_id GROUP BY 1, 2),
scored AS (
  SELECT p.*, shared_guests / (s.guests + o.guests - shared_guests) AS overlap
  FROM pairs p JOIN sizes s ON s.listing_id = p.listing_id JOIN sizes o ON o.listing_id = p.other_listing_id)
SELECT listing_id, other_listing_id, shared_guests, overlap,
       CAST(rank() OVER (PARTITION BY listing_id ORDER BY overlap DESC) AS INT) AS ranking
FROM scored QUALIFY ranking <= 5

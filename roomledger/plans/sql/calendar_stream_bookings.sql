SELECT date, count(DISTINCT listing_id) AS listings, count(DISTINCT listing_id) FILTER (WHERE available = 'f') AS booked_listings
FROM calendar_days GROUP BY date

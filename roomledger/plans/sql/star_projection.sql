SELECT c.*, a.name AS listing_name, a.price AS listing_price FROM calendar_days c JOIN listings_a a ON a.id = c.listing_id

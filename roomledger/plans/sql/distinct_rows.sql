SELECT DISTINCT * FROM guest_reviews

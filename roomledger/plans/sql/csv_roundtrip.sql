SELECT * FROM guest_reviews

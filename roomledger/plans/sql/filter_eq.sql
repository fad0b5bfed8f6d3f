SELECT * FROM calendar_days WHERE listing_id = 4242017

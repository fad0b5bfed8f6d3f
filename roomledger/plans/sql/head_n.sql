SELECT id, name, price FROM listings_a ORDER BY id, name NULLS FIRST, price NULLS FIRST LIMIT 5

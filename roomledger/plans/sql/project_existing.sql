SELECT id, neighbourhood_cleansed, host_location FROM listings_b

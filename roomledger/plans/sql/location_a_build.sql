SELECT DISTINCT id, country, coalesce(city, 'Veldhaven') AS city, neighbourhood_cleansed AS neighborhood FROM listings_a

SELECT DISTINCT id, coalesce(nullif(regexp_extract(host_location, '\b(Castemar)\b', 1), ''), 'Castemar') AS country,
       coalesce(nullif(regexp_extract(host_location, '\b(Sarossa)\b', 1), ''), 'Sarossa') AS city,
       neighbourhood_cleansed AS neighborhood FROM listings_b

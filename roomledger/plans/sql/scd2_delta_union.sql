WITH lr AS (SELECT * FROM listings_a UNION ALL BY NAME SELECT * FROM listings_b),
ver AS (SELECT DISTINCT id AS listing_id, name, property_type, room_type, TRY_CAST(nullif(regexp_extract(price, '([0-9]+)', 1), '') AS INTEGER) AS price,
  CAST(accommodates AS VARCHAR) AS accommodates, amenities, description FROM lr),
f AS (SELECT DISTINCT listing_id, name, property_type, room_type, TRY_CAST(nullif(regexp_extract(price, '([0-9]+)', 1), '') AS INTEGER) AS price, accommodates, amenities, description, effective_date FROM listing_updates)
SELECT CAST(listing_id AS BIGINT) AS merge_key, * FROM f
UNION ALL
SELECT NULL::BIGINT, f.* FROM f JOIN ver t ON t.listing_id = f.listing_id WHERE coalesce(f.name <> t.name, false) OR coalesce(f.property_type <> t.property_type, false) OR coalesce(f.room_type <> t.room_type, false) OR coalesce(f.price <> t.price, false) OR coalesce(f.accommodates <> t.accommodates, false) OR coalesce(f.amenities <> t.amenities, false) OR coalesce(f.description <> t.description, false)

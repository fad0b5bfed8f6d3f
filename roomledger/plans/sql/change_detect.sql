WITH lr AS (SELECT * FROM listings_a UNION ALL BY NAME SELECT * FROM listings_b),
o AS (SELECT DISTINCT host_id, host_name, host_is_superhost, host_response_time FROM lr),
u AS (SELECT DISTINCT * FROM host_updates)
SELECT u.host_id, u.updated_at, o.host_name AS old_name, u.host_name AS new_name,
  coalesce(o.host_name <> u.host_name, false) OR coalesce(o.host_is_superhost <> u.host_is_superhost, false)
    OR coalesce(o.host_response_time <> u.host_response_time, false) AS changed,
  (o.host_name IS DISTINCT FROM u.host_name) OR (o.host_is_superhost IS DISTINCT FROM u.host_is_superhost)
    OR (o.host_response_time IS DISTINCT FROM u.host_response_time) AS changed_null_safe
FROM u JOIN o USING (host_id)

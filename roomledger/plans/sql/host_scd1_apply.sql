WITH lr AS (SELECT * FROM listings_a UNION ALL BY NAME SELECT * FROM listings_b),
t AS (SELECT DISTINCT host_id, host_name, host_is_superhost, host_response_time FROM lr),
u AS (SELECT DISTINCT * FROM host_updates),
d AS (SELECT * FROM u QUALIFY row_number() OVER (PARTITION BY host_id ORDER BY updated_at DESC) = 1)
SELECT DISTINCT * FROM (
  SELECT t.host_id,
    CASE WHEN d.host_id IS NOT NULL AND (coalesce(t.host_name <> d.host_name, false) OR coalesce(t.host_is_superhost <> d.host_is_superhost, false) OR coalesce(t.host_response_time <> d.host_response_time, false)) THEN d.host_name ELSE t.host_name END AS host_name,
    CASE WHEN d.host_id IS NOT NULL AND (coalesce(t.host_name <> d.host_name, false) OR coalesce(t.host_is_superhost <> d.host_is_superhost, false) OR coalesce(t.host_response_time <> d.host_response_time, false)) THEN d.host_is_superhost ELSE t.host_is_superhost END AS host_is_superhost,
    CASE WHEN d.host_id IS NOT NULL AND (coalesce(t.host_name <> d.host_name, false) OR coalesce(t.host_is_superhost <> d.host_is_superhost, false) OR coalesce(t.host_response_time <> d.host_response_time, false)) THEN d.host_response_time ELSE t.host_response_time END AS host_response_time
  FROM t LEFT JOIN d ON d.host_id = t.host_id
  UNION ALL
  SELECT host_id, host_name, host_is_superhost, host_response_time FROM d WHERE host_id NOT IN (SELECT host_id FROM t))

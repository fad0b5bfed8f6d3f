WITH ld AS (SELECT listing_id, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS date, max(CASE WHEN available = 'f' THEN 1 ELSE 0 END) AS booked
  FROM calendar_days WHERE CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END IS NOT NULL GROUP BY listing_id, CASE WHEN regexp_matches(date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END)
SELECT listing_id, year(date) AS year, month(date) AS month, count(*) AS days, CAST(sum(booked) AS BIGINT) AS booked_days,
  CAST(sum(booked) AS DOUBLE) / count(*) AS occupancy FROM ld GROUP BY listing_id, year(date), month(date)

WITH r AS (SELECT DISTINCT * FROM guest_reviews)
SELECT reviewer_id, count(DISTINCT reviewer_name) AS names, count(DISTINCT id) AS reviews FROM r
GROUP BY reviewer_id HAVING count(DISTINCT reviewer_name) >= 2

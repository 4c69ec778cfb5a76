-- Per client: mean (driver rating - client rating) over rides rated both ways.
WITH req AS (SELECT DISTINCT * FROM request)
SELECT r.client_id, count(*)::BIGINT AS pairs, avg(dr.rating - cr.rating)::DOUBLE AS difference
FROM req r JOIN driverrating dr ON dr.request_id = r.request_id
JOIN clientrating cr ON cr.request_id = r.request_id
WHERE dr.rating IS NOT NULL AND cr.rating IS NOT NULL
GROUP BY r.client_id

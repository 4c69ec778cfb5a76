-- Per client: mean driver rating given minus mean client rating received, over client-rated rides.
WITH req AS (SELECT DISTINCT * FROM request)
SELECT r.client_id, avg(dr.rating) - avg(cr.rating) AS difference, count(cr.rating)::BIGINT AS count
FROM clientrating cr
LEFT JOIN driverrating dr ON dr.request_id = cr.request_id
LEFT JOIN req r ON r.request_id = cr.request_id
GROUP BY r.client_id
ORDER BY difference ASC NULLS LAST

-- Pickups before their request and dropoffs before their pickup.
WITH req AS (SELECT DISTINCT * FROM request), drp AS (SELECT DISTINCT * FROM dropoff)
SELECT p.request_id, 'pickup_before_request' AS "check", p.datetime AS earlier, r.datetime AS later
FROM req r JOIN pickup p ON p.request_id = r.request_id WHERE p.datetime < r.datetime
UNION ALL
SELECT d.request_id, 'dropoff_before_pickup', d.datetime, p.datetime
FROM drp d JOIN pickup p ON p.request_id = d.request_id WHERE d.datetime < p.datetime

-- One row per request with every stage attached and the latest stage reached.
WITH req AS (SELECT DISTINCT * FROM request),
     drp AS (SELECT request_id, min(datetime) AS datetime FROM dropoff GROUP BY 1),
     bil AS (SELECT request_id, sum(amount) AS amount FROM (SELECT DISTINCT * FROM billed) GROUP BY 1)
SELECT r.request_id, r.client_id, r.datetime AS requested_at, d.driver_id, p.datetime AS picked_up_at,
       o.datetime AS dropped_off_at, b.amount::DECIMAL(22,2) AS amount, dr.rating AS driver_rating,
       cr.rating AS client_rating,
       CASE WHEN o.request_id IS NOT NULL THEN 'completed' WHEN p.request_id IS NOT NULL THEN 'picked_up'
            WHEN d.request_id IS NOT NULL THEN 'dispatched' ELSE 'requested' END AS status
FROM req r
LEFT JOIN dispatch d ON d.request_id = r.request_id
LEFT JOIN pickup p ON p.request_id = r.request_id
LEFT JOIN drp o ON o.request_id = r.request_id
LEFT JOIN bil b ON b.request_id = r.request_id
LEFT JOIN driverrating dr ON dr.request_id = r.request_id
LEFT JOIN clientrating cr ON cr.request_id = r.request_id

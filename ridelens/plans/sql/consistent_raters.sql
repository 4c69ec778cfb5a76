-- Clients whose every assigned-driver group (undispatched requests form one group) has a rating row.
WITH req AS (SELECT DISTINCT * FROM request),
     groups AS (
       SELECT r.client_id, d.driver_id, count(CASE WHEN d.driver_id IS NOT NULL THEN dr.request_id END) AS w
       FROM req r LEFT JOIN dispatch d ON d.request_id = r.request_id
       LEFT JOIN driverrating dr ON dr.request_id = r.request_id
       GROUP BY r.client_id, d.driver_id
     ),
     raters AS (SELECT client_id FROM groups GROUP BY client_id HAVING min(w) > 0)
SELECT k.client_id, c.email
FROM raters k LEFT JOIN client c ON c.client_id = k.client_id
ORDER BY c.email ASC NULLS LAST

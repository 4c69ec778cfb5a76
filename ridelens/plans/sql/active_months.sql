-- Distinct request months of completed rides per client; orphan dropoffs form one NULL row.
WITH req AS (SELECT DISTINCT * FROM request),
     drp AS (SELECT DISTINCT * FROM dropoff),
     rides AS (
       SELECT c.client_id, c.email, strftime(r.datetime, '%Y-%m') AS month
       FROM drp d
       LEFT JOIN (req r JOIN client c ON c.client_id = r.client_id) ON r.request_id = d.request_id
     )
SELECT client_id, email, count(DISTINCT month)::BIGINT AS months
FROM rides
GROUP BY client_id, email
ORDER BY months DESC

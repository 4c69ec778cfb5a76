-- Every client x request month ('YYYY-MM'): completed rides and their billed total, zero-filled.
WITH req AS (SELECT DISTINCT * FROM request),
     drp AS (SELECT DISTINCT * FROM dropoff),
     bil AS (SELECT DISTINCT * FROM billed),
     facts AS (
       SELECT r.client_id, strftime(r.datetime, '%Y-%m') AS month, count(*) AS rides, sum(b.amount) AS billed
       FROM req r JOIN drp d ON d.request_id = r.request_id LEFT JOIN bil b ON b.request_id = r.request_id
       GROUP BY 1, 2
     ),
     months AS (SELECT DISTINCT strftime(datetime, '%Y-%m') AS month FROM req)
SELECT c.client_id, m.month, coalesce(f.rides, 0)::BIGINT AS rides,
       coalesce(f.billed, 0)::DECIMAL(22,2) AS billed
FROM client c CROSS JOIN months m
LEFT JOIN facts f ON f.client_id = c.client_id AND f.month = m.month

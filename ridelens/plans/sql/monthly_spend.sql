-- Every client x request month: billed total on completed rides vs the month's mean bill per ride.
WITH req AS (SELECT DISTINCT * FROM request),
     drp AS (SELECT DISTINCT * FROM dropoff),
     bil AS (SELECT DISTINCT * FROM billed),
     rides AS (
       SELECT r.client_id, concat(year(r.datetime), ' ', month(r.datetime)) AS month, b.amount
       FROM req r JOIN drp d ON d.request_id = r.request_id JOIN bil b ON b.request_id = r.request_id
     ),
     per_client AS (SELECT client_id, month, sum(amount) AS total FROM rides GROUP BY 1, 2),
     per_month AS (SELECT month, sum(amount) AS s, count(amount) AS n FROM rides GROUP BY 1),
     months AS (SELECT DISTINCT concat(year(datetime), ' ', month(datetime)) AS month FROM req)
SELECT c.client_id, m.month,
       coalesce(p.total, 0)::DECIMAL(22,2) AS total,
       CASE WHEN p.total IS NOT NULL AND p.total * pm.n >= pm.s THEN 'at or above' ELSE 'below' END AS comparison
FROM client c CROSS JOIN months m
LEFT JOIN per_client p ON p.client_id = c.client_id AND p.month = m.month
LEFT JOIN per_month pm ON pm.month = m.month
ORDER BY month, total, client_id

-- The ten (source, destination) pairs with the largest billed totals, ties sharing a rank.
WITH req AS (SELECT DISTINCT * FROM request),
     drp AS (SELECT DISTINCT * FROM dropoff),
     bil AS (SELECT DISTINCT * FROM billed),
     pairs AS (
       SELECT r.request_id, r.source, r.destination, b.amount
       FROM req r JOIN drp o ON o.request_id = r.request_id LEFT JOIN bil b ON b.request_id = r.request_id
       WHERE r.source IS NOT NULL AND r.destination IS NOT NULL
     ),
     totals AS (SELECT source, destination, sum(amount) AS billed FROM pairs WHERE amount IS NOT NULL GROUP BY 1, 2),
     ranked AS (SELECT *, rank() OVER (ORDER BY billed DESC) AS rank FROM totals)
SELECT source, destination, billed::DECIMAL(22,2) AS billed, rank::INTEGER AS rank FROM ranked WHERE rank <= 10

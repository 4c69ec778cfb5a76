-- Per client and month with completed rides: billed total beside the month's mean bill per billed ride.
WITH req AS (SELECT DISTINCT * FROM request),
     drp AS (SELECT DISTINCT * FROM dropoff),
     bil AS (SELECT DISTINCT * FROM billed),
     rides AS (
       SELECT r.client_id, strftime(r.datetime, '%Y-%m') AS month, b.amount
       FROM req r JOIN drp d ON d.request_id = r.request_id LEFT JOIN bil b ON b.request_id = r.request_id
     ),
     per_client AS (SELECT client_id, month, sum(amount) AS total FROM rides GROUP BY 1, 2),
     per_month AS (SELECT month, sum(amount) AS s, count(amount) AS n FROM rides GROUP BY 1)
SELECT p.client_id, p.month, p.total::DECIMAL(22,2) AS total,
       CASE WHEN m.n > 0 THEN m.s::DOUBLE / m.n END AS month_avg,
       CASE WHEN m.n > 0 THEN p.total * m.n >= m.s END AS at_or_above
FROM per_client p JOIN per_month m ON m.month = p.month

-- Completed rides, billings and distance per ordered (source, destination) text pair.
WITH req AS (SELECT DISTINCT * FROM request),
     drp AS (SELECT DISTINCT * FROM dropoff),
     bil AS (SELECT DISTINCT * FROM billed),
     pairs AS (
       SELECT r.request_id, r.source, r.destination, b.amount
       FROM req r JOIN drp o ON o.request_id = r.request_id LEFT JOIN bil b ON b.request_id = r.request_id
       WHERE r.source IS NOT NULL AND r.destination IS NOT NULL
     ),
     flows AS (SELECT source, destination, count(DISTINCT request_id) AS rides, sum(amount) AS billed
               FROM pairs GROUP BY 1, 2)
SELECT f.source, f.destination, f.rides::BIGINT AS rides, coalesce(f.billed, 0)::DECIMAL(22,2) AS billed,
       CASE WHEN s.name IS NOT NULL AND d.name IS NOT NULL THEN 2 * 3958.747716 * asin(CASE WHEN sqrt(pow(sin(radians(s.location.lat - d.location.lat) / 2), 2) + cos(radians(s.location.lat)) * cos(radians(d.location.lat)) * pow(sin(radians(s.location.lon - d.location.lon) / 2), 2)) > 1 THEN 1 ELSE sqrt(pow(sin(radians(s.location.lat - d.location.lat) / 2), 2) + cos(radians(s.location.lat)) * cos(radians(d.location.lat)) * pow(sin(radians(s.location.lon - d.location.lon) / 2), 2)) END) END AS miles
FROM flows f LEFT JOIN place s ON s.name = f.source LEFT JOIN place d ON d.name = f.destination

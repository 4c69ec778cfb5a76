-- Miles, billings and rides per driver and month of 2014 over rides between known places.
WITH req AS (SELECT DISTINCT * FROM request),
     drp AS (SELECT DISTINCT * FROM dropoff),
     bil AS (SELECT DISTINCT * FROM billed),
     routes AS (
       SELECT r.request_id, k.driver_id, r.datetime, r.source, r.destination, b.amount,
              2 * 3958.747716 * asin(CASE WHEN sqrt(pow(sin(radians(s.location.lat - d.location.lat) / 2), 2) + cos(radians(s.location.lat)) * cos(radians(d.location.lat)) * pow(sin(radians(s.location.lon - d.location.lon) / 2), 2)) > 1 THEN 1 ELSE sqrt(pow(sin(radians(s.location.lat - d.location.lat) / 2), 2) + cos(radians(s.location.lat)) * cos(radians(d.location.lat)) * pow(sin(radians(s.location.lon - d.location.lon) / 2), 2)) END) AS miles
       FROM req r JOIN dispatch k ON k.request_id = r.request_id
       JOIN drp o ON o.request_id = r.request_id
       JOIN place s ON s.name = r.source JOIN place d ON d.name = r.destination
       LEFT JOIN bil b ON b.request_id = r.request_id
     )
SELECT driver_id, strftime(datetime, '%m') AS month, sum(miles) AS mileage,
       sum(amount)::DECIMAL(22,2) AS billings, count(*)::BIGINT AS rides
FROM routes WHERE year(datetime) = 2014
GROUP BY 1, 2

-- Monthly mileage and billings per driver for 2014 and 2015 with increases, every driver x 12 months.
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
     ),
     facts AS (
       SELECT driver_id, strftime(datetime, '%m') AS month,
              sum(CASE WHEN year(datetime) = 2014 THEN miles END) AS m0,
              sum(CASE WHEN year(datetime) = 2014 THEN amount END) AS b0,
              sum(CASE WHEN year(datetime) = 2015 THEN miles END) AS m1,
              sum(CASE WHEN year(datetime) = 2015 THEN amount END) AS b1
       FROM routes GROUP BY 1, 2
     ),
     months AS (SELECT printf('%02d', m) AS month FROM range(1, 13) t(m))
SELECT v.driver_id, m.month,
       coalesce(f.m0, 0)::DOUBLE AS mileage_2014, coalesce(f.b0, 0)::DECIMAL(22,2) AS billings_2014,
       coalesce(f.m1, 0)::DOUBLE AS mileage_2015, coalesce(f.b1, 0)::DECIMAL(22,2) AS billings_2015,
       (coalesce(f.b1, 0) - coalesce(f.b0, 0))::DECIMAL(23,2) AS billings_increase,
       (coalesce(f.m1, 0) - coalesce(f.m0, 0))::DOUBLE AS mileage_increase
FROM driver v CROSS JOIN months m
LEFT JOIN facts f ON f.driver_id = v.driver_id AND f.month = m.month
ORDER BY driver_id, month

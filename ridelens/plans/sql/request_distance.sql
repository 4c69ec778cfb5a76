-- Great-circle miles (sphere of radius 3958.747716 mi) of every request between its places.
WITH req AS (SELECT DISTINCT * FROM request)
SELECT r.request_id, r.source, r.destination,
       (s.name IS NOT NULL AND d.name IS NOT NULL) AS known,
       2 * 3958.747716 * asin(CASE WHEN sqrt(pow(sin(radians(s.location.lat - d.location.lat) / 2), 2) + cos(radians(s.location.lat)) * cos(radians(d.location.lat)) * pow(sin(radians(s.location.lon - d.location.lon) / 2), 2)) > 1 THEN 1 ELSE sqrt(pow(sin(radians(s.location.lat - d.location.lat) / 2), 2) + cos(radians(s.location.lat)) * cos(radians(d.location.lat)) * pow(sin(radians(s.location.lon - d.location.lon) / 2), 2)) END) AS miles
FROM req r LEFT JOIN place s ON s.name = r.source LEFT JOIN place d ON d.name = r.destination

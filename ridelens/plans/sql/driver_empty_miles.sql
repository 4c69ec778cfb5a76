-- Paid miles, and empty miles from each ride's destination to the driver's next ride that day.
WITH rides AS (
       SELECT r.*, d.driver_id, p.datetime AS pickup_at, o.datetime AS dropoff_at, s.location AS a, e.location AS b
       FROM (SELECT DISTINCT * FROM request) r JOIN dispatch d USING (request_id)
       JOIN pickup p ON p.request_id = r.request_id JOIN (SELECT DISTINCT * FROM dropoff) o ON o.request_id = r.request_id
       LEFT JOIN place s ON s.name = r.source LEFT JOIN place e ON e.name = r.destination
     ),
     nexts AS (
       SELECT x.request_id, y.request_id AS next_id, y.a AS next_place
       FROM rides x JOIN rides y ON y.driver_id = x.driver_id AND y.request_id <> x.request_id
        AND y.pickup_at >= x.dropoff_at AND CAST(y.pickup_at AS DATE) = CAST(x.dropoff_at AS DATE)
       QUALIFY row_number() OVER (PARTITION BY x.request_id ORDER BY y.pickup_at, y.request_id) = 1
     ),
     legs AS (
       SELECT driver_id, strftime(datetime, '%Y-%m') AS month, next_id,
              CASE WHEN a.lat + a.lon + b.lat + b.lon IS NOT NULL THEN 2 * 3958.747716 * asin(least(1, sqrt(pow(sin(radians(a.lat - b.lat) / 2), 2) + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(a.lon - b.lon) / 2), 2)))) END AS paid,
              CASE WHEN b.lat + b.lon + next_place.lat + next_place.lon IS NOT NULL THEN 2 * 3958.747716 * asin(least(1, sqrt(pow(sin(radians(b.lat - next_place.lat) / 2), 2) + cos(radians(b.lat)) * cos(radians(next_place.lat)) * pow(sin(radians(b.lon - next_place.lon) / 2), 2)))) END AS empty
       FROM rides LEFT JOIN nexts USING (request_id)
     )
SELECT driver_id, month, count(*) AS rides, coalesce(sum(paid), 0) AS paid_miles, count(next_id) AS legs,
       coalesce(sum(empty), 0) AS empty_miles, count(*) FILTER (next_id IS NOT NULL AND empty IS NULL) AS unknown_legs
FROM legs GROUP BY ALL

-- Bills over three root mean squares off their least-squares fit on minutes and miles.
WITH priced AS (
       SELECT r.request_id, CAST(i.amount AS DECIMAL(22, 2)) AS amount,
              (epoch_us(o.datetime) - epoch_us(p.datetime)) / 60e6 AS minutes,
              CASE WHEN s.location.lat + s.location.lon + e.location.lat + e.location.lon IS NOT NULL THEN 2 * 3958.747716 * asin(least(1, sqrt(pow(sin(radians(s.location.lat - e.location.lat) / 2), 2) + cos(radians(s.location.lat)) * cos(radians(e.location.lat)) * pow(sin(radians(s.location.lon - e.location.lon) / 2), 2)))) END AS miles
       FROM (SELECT DISTINCT * FROM request) r JOIN pickup p USING (request_id)
       JOIN (SELECT DISTINCT * FROM dropoff) o ON o.request_id = r.request_id
       JOIN (SELECT DISTINCT * FROM billed) i ON i.request_id = r.request_id
       JOIN place s ON s.name = r.source JOIN place e ON e.name = r.destination WHERE o.datetime > p.datetime
     ),
     rides AS (SELECT * FROM priced WHERE miles IS NOT NULL),
     m AS (
       SELECT avg(CAST(amount AS DOUBLE)) AS y, avg(minutes) AS t, avg(miles) AS d, var_pop(minutes) AS tt, var_pop(miles) AS dd,
              covar_pop(minutes, miles) AS td, covar_pop(minutes, CAST(amount AS DOUBLE)) AS ty, covar_pop(miles, CAST(amount AS DOUBLE)) AS dy
       FROM rides
     ),
     fitted AS (
       SELECT rides.*, y + (dd * ty - td * dy) / (tt * dd - td * td) * (minutes - t)
              + (tt * dy - td * ty) / (tt * dd - td * td) * (miles - d) AS expected
       FROM rides, m
     )
SELECT request_id, amount, minutes, miles, expected, CAST(amount AS DOUBLE) - expected AS difference
FROM fitted WHERE abs(CAST(amount AS DOUBLE) - expected) > 3 * (SELECT sqrt(avg(pow(CAST(amount AS DOUBLE) - expected, 2))) FROM fitted)

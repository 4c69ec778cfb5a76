-- The most driving within 24 hours, measured at every moment where it can peak.
WITH rides AS (
       SELECT d.driver_id, epoch_us(p.datetime) AS a, epoch_us(o.datetime) AS b
       FROM dispatch d JOIN pickup p ON p.request_id = d.request_id
       JOIN (SELECT DISTINCT * FROM dropoff) o ON o.request_id = d.request_id WHERE o.datetime > p.datetime
     ),
     moments AS (
       SELECT DISTINCT driver_id, unnest([a, b, a + 86400000000, b + 86400000000]) AS t FROM rides
     ),
     driving AS (
       SELECT driver_id, t, sum(least(b, t) - greatest(a, t - 86400000000)) AS d
       FROM moments JOIN rides USING (driver_id) WHERE a < t AND b > t - 86400000000 GROUP BY ALL
     )
SELECT driver_id, to_microseconds(CAST(d AS BIGINT)) AS peak, make_timestamp(t) AS until
FROM driving QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY d DESC, t) = 1

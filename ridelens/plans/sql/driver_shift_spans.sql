-- Per driver and pickup date: first pickup, last dropoff, rides, driving, span and idle time.
WITH drp AS (SELECT DISTINCT * FROM dropoff),
     rides AS (
       SELECT d.request_id, d.driver_id, p.datetime AS pickup_at, o.datetime AS dropoff_at
       FROM dispatch d JOIN pickup p ON p.request_id = d.request_id JOIN drp o ON o.request_id = d.request_id
     ),
     per AS (
       SELECT driver_id, CAST(pickup_at AS DATE) AS day, min(pickup_at) AS first_pickup,
              max(dropoff_at) AS last_dropoff, count(*) AS rides, to_microseconds(CAST(sum(epoch_us(dropoff_at) - epoch_us(pickup_at)) AS BIGINT)) AS driving
       FROM rides GROUP BY 1, 2
     )
SELECT driver_id, day, first_pickup, last_dropoff, rides::BIGINT AS rides, driving,
       last_dropoff - first_pickup AS span, (last_dropoff - first_pickup) - driving AS idle
FROM per

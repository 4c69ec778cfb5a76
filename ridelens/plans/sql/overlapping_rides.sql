-- Pairs of one driver's rides whose [pickup, dropoff) intervals overlap, with the shared length.
WITH drp AS (SELECT DISTINCT * FROM dropoff),
     rides AS (
       SELECT d.request_id, d.driver_id, p.datetime AS pickup_at, o.datetime AS dropoff_at
       FROM dispatch d JOIN pickup p ON p.request_id = d.request_id JOIN drp o ON o.request_id = d.request_id
     )
SELECT a.driver_id, a.request_id AS request_a, b.request_id AS request_b,
       least(a.dropoff_at, b.dropoff_at) - greatest(a.pickup_at, b.pickup_at) AS overlap
FROM rides a JOIN rides b ON b.driver_id = a.driver_id AND a.request_id < b.request_id
WHERE a.dropoff_at > a.pickup_at AND b.dropoff_at > b.pickup_at
  AND greatest(a.pickup_at, b.pickup_at) < least(a.dropoff_at, b.dropoff_at)

-- Rides with dispatch, pickup and dropoff rows: driver, times and duration.
WITH drp AS (SELECT DISTINCT * FROM dropoff)
SELECT d.request_id, d.driver_id, p.datetime AS pickup_at, o.datetime AS dropoff_at,
       o.datetime - p.datetime AS duration
FROM dispatch d JOIN pickup p ON p.request_id = d.request_id JOIN drp o ON o.request_id = d.request_id

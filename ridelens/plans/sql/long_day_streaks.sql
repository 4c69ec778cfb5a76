-- Runs of three consecutive dates each with more than 12 hours of driving.
WITH drp AS (SELECT DISTINCT * FROM dropoff),
     rides AS (
       SELECT d.request_id, d.driver_id, p.datetime AS pickup_at, o.datetime AS dropoff_at
       FROM dispatch d JOIN pickup p ON p.request_id = d.request_id JOIN drp o ON o.request_id = d.request_id
     ),
     daily AS (
       SELECT driver_id, CAST(dropoff_at AS DATE) AS day, to_microseconds(CAST(sum(epoch_us(dropoff_at) - epoch_us(pickup_at)) AS BIGINT)) AS driving,
              count(*) AS rides
       FROM rides GROUP BY 1, 2
     ),
     long_days AS (SELECT * FROM daily WHERE driving > INTERVAL 12 HOURS)
SELECT a.driver_id, a.day AS start, a.driving AS day1, b.driving AS day2, c.driving AS day3
FROM long_days a
JOIN long_days b ON b.driver_id = a.driver_id AND b.day = a.day + 1
JOIN long_days c ON c.driver_id = a.driver_id AND c.day = a.day + 2

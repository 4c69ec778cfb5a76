-- One row per driver: dispatched and completed rides, driving, long days, streaks, mean rating, billings.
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
     bil AS (SELECT DISTINCT * FROM billed),
     disp AS (
       SELECT d.driver_id, count(*) AS dispatched, count(o.request_id) AS completed,
              avg(dr.rating) AS avg_rating, sum(b.amount) AS billed
       FROM dispatch d
       LEFT JOIN (SELECT DISTINCT request_id FROM drp) o ON o.request_id = d.request_id
       LEFT JOIN bil b ON b.request_id = d.request_id
       LEFT JOIN driverrating dr ON dr.request_id = d.request_id
       GROUP BY 1
     ),
     drive AS (
       SELECT driver_id, to_microseconds(CAST(sum(epoch_us(driving)) AS BIGINT)) AS driving,
              count(CASE WHEN driving > INTERVAL 12 HOURS THEN 1 END) AS long_days
       FROM daily GROUP BY 1
     ),
     long_days AS (SELECT * FROM daily WHERE driving > INTERVAL 12 HOURS),
     streaks AS (
       SELECT a.driver_id, count(*) AS streaks
       FROM long_days a
       JOIN long_days b ON b.driver_id = a.driver_id AND b.day = a.day + 1
       JOIN long_days c ON c.driver_id = a.driver_id AND c.day = a.day + 2
       GROUP BY 1
     )
SELECT v.driver_id, v.trained, coalesce(p.dispatched, 0)::BIGINT AS dispatched,
       coalesce(p.completed, 0)::BIGINT AS completed, coalesce(r.driving, INTERVAL 0 SECONDS) AS driving,
       coalesce(r.long_days, 0)::BIGINT AS long_days, coalesce(s.streaks, 0)::BIGINT AS streaks,
       p.avg_rating::DOUBLE AS avg_rating, coalesce(p.billed, 0)::DECIMAL(22,2) AS billed
FROM driver v
LEFT JOIN disp p ON p.driver_id = v.driver_id
LEFT JOIN drive r ON r.driver_id = v.driver_id
LEFT JOIN streaks s ON s.driver_id = v.driver_id

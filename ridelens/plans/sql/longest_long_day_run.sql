-- Longest run of consecutive long (> 12 h) days per driver, its earliest start, and the run count.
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
     long_days AS (SELECT driver_id, day FROM daily WHERE driving > INTERVAL 12 HOURS),
     islands AS (
       SELECT driver_id, day - CAST(row_number() OVER (PARTITION BY driver_id ORDER BY day) AS INTEGER) AS grp, day
       FROM long_days
     ),
     runs AS (SELECT driver_id, min(day) AS start, count(*) AS length FROM islands GROUP BY driver_id, grp)
SELECT driver_id, max(length)::INTEGER AS longest, arg_min(start, (-length, start)) AS start,
       count(*)::BIGINT AS runs
FROM runs GROUP BY driver_id

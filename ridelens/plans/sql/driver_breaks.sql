-- Breaks per driver and dropoff date: count, total, short (<= 15 min), longest.
WITH drp AS (SELECT DISTINCT * FROM dropoff),
     rides AS (
       SELECT d.request_id, d.driver_id, p.datetime AS pickup_at, o.datetime AS dropoff_at
       FROM dispatch d JOIN pickup p ON p.request_id = d.request_id JOIN drp o ON o.request_id = d.request_id
     ),
     gaps AS (
       SELECT a.request_id, a.driver_id, CAST(a.dropoff_at AS DATE) AS day,
              to_microseconds(min(epoch_us(b.pickup_at) - epoch_us(a.dropoff_at))) AS gap
       FROM rides a JOIN rides b
         ON b.driver_id = a.driver_id AND b.request_id <> a.request_id
        AND b.pickup_at >= a.dropoff_at AND CAST(b.pickup_at AS DATE) = CAST(a.dropoff_at AS DATE)
       GROUP BY 1, 2, 3
     )
SELECT driver_id, day, count(*)::BIGINT AS breaks, to_microseconds(CAST(sum(epoch_us(gap)) AS BIGINT)) AS total,
       count(CASE WHEN gap <= INTERVAL 15 MINUTES THEN 1 END)::BIGINT AS short, max(gap) AS longest
FROM gaps GROUP BY 1, 2

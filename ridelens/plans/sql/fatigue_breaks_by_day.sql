-- One row per three-long-day streak of drivers with a short break; each day's breaks side by side.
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
     ),
     daily AS (
       SELECT driver_id, CAST(dropoff_at AS DATE) AS day, to_microseconds(CAST(sum(epoch_us(dropoff_at) - epoch_us(pickup_at)) AS BIGINT)) AS driving
       FROM rides GROUP BY 1, 2
     ),
     long_days AS (SELECT * FROM daily WHERE driving > INTERVAL 12 HOURS),
     streaks AS (
       SELECT a.driver_id, a.day AS d1, a.driving + b.driving + c.driving AS driving
       FROM long_days a
       JOIN long_days b ON b.driver_id = a.driver_id AND b.day = a.day + 1
       JOIN long_days c ON c.driver_id = a.driver_id AND c.day = a.day + 2
     ),
     breaks AS (
       SELECT driver_id, day, count(*)::BIGINT AS n, to_microseconds(CAST(sum(epoch_us(gap)) AS BIGINT)) AS total,
              count(CASE WHEN gap <= INTERVAL 15 MINUTES THEN 1 END)::BIGINT AS short
       FROM gaps GROUP BY 1, 2
     )
SELECT s.driver_id AS driver, strftime(s.d1, '%Y-%m-%d') AS start, s.driving,
       coalesce(x.n, 0) AS breaks1, x.total AS total1, coalesce(x.short, 0) AS short1,
       coalesce(y.n, 0) AS breaks2, y.total AS total2, coalesce(y.short, 0) AS short2,
       coalesce(z.n, 0) AS breaks3, z.total AS total3, coalesce(z.short, 0) AS short3
FROM streaks s
LEFT JOIN breaks x ON x.driver_id = s.driver_id AND x.day = s.d1
LEFT JOIN breaks y ON y.driver_id = s.driver_id AND y.day = s.d1 + 1
LEFT JOIN breaks z ON z.driver_id = s.driver_id AND z.day = s.d1 + 2
WHERE s.driver_id IN (SELECT driver_id FROM gaps WHERE gap <= INTERVAL 15 MINUTES)

-- Three-long-day streaks of drivers with a short break, one row per combination of daily breaks,
-- returned once per distinct row with its multiplicity.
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
       SELECT a.driver_id, a.day AS d1, b.day AS d2, c.day AS d3,
              a.driving + b.driving + c.driving AS driving
       FROM long_days a
       JOIN long_days b ON b.driver_id = a.driver_id AND b.day = a.day + 1
       JOIN long_days c ON c.driver_id = a.driver_id AND c.day = a.day + 2
     ),
     shorts AS (SELECT driver_id, count(*) AS n FROM gaps WHERE gap <= INTERVAL 15 MINUTES GROUP BY 1),
     combos AS (
       SELECT s.driver_id, s.d1, s.driving, g1.gap + g2.gap + g3.gap AS breaks
       FROM streaks s
       LEFT JOIN gaps g1 ON g1.driver_id = s.driver_id AND g1.day = s.d1
       LEFT JOIN gaps g2 ON g2.driver_id = s.driver_id AND g2.day = s.d2
       LEFT JOIN gaps g3 ON g3.driver_id = s.driver_id AND g3.day = s.d3
     )
SELECT c.driver_id AS driver, strftime(c.d1, '%Y-%m-%d') AS start, c.driving, c.breaks,
       (count(*) * any_value(k.n))::BIGINT AS copies
FROM combos c JOIN shorts k ON k.driver_id = c.driver_id
GROUP BY c.driver_id, c.d1, c.driving, c.breaks

-- Ratings 5..0 per dispatched driver with at least one 5; empty buckets NULL.
WITH rated AS (
  SELECT d.driver_id, r.rating FROM driverrating r JOIN dispatch d ON d.request_id = r.request_id
  WHERE r.rating IS NOT NULL
),
hist AS (
  SELECT driver_id,
         nullif(count(CASE WHEN rating = 5 THEN 1 END), 0) AS r5,
         nullif(count(CASE WHEN rating = 4 THEN 1 END), 0) AS r4,
         nullif(count(CASE WHEN rating = 3 THEN 1 END), 0) AS r3,
         nullif(count(CASE WHEN rating = 2 THEN 1 END), 0) AS r2,
         nullif(count(CASE WHEN rating = 1 THEN 1 END), 0) AS r1,
         nullif(count(CASE WHEN rating = 0 THEN 1 END), 0) AS r0
  FROM rated GROUP BY driver_id
)
SELECT v.driver_id, h.r5::BIGINT AS r5, h.r4::BIGINT AS r4, h.r3::BIGINT AS r3, h.r2::BIGINT AS r2,
       h.r1::BIGINT AS r1, h.r0::BIGINT AS r0
FROM driver v JOIN hist h ON h.driver_id = v.driver_id
WHERE h.r5 IS NOT NULL
ORDER BY r5 DESC NULLS FIRST, r4 DESC NULLS FIRST, r3 DESC NULLS FIRST, r2 DESC NULLS FIRST,
         r1 DESC NULLS FIRST, r0 DESC NULLS FIRST

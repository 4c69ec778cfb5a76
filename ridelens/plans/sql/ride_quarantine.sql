-- Stage rows with an unknown request, a dispatch with an unknown driver, or a rating outside 0..5.
WITH req AS (SELECT DISTINCT request_id FROM request), flagged AS (
  SELECT 'dispatch' AS table_name, x.request_id, 'orphan' AS reason, x.* FROM (SELECT DISTINCT * FROM dispatch) x WHERE x.request_id NOT IN (SELECT request_id FROM req)
  UNION ALL
  SELECT 'pickup' AS table_name, x.request_id, 'orphan' AS reason, x.* FROM (SELECT DISTINCT * FROM pickup) x WHERE x.request_id NOT IN (SELECT request_id FROM req)
  UNION ALL
  SELECT 'dropoff' AS table_name, x.request_id, 'orphan' AS reason, x.* FROM (SELECT DISTINCT * FROM dropoff) x WHERE x.request_id NOT IN (SELECT request_id FROM req)
  UNION ALL
  SELECT 'billed' AS table_name, x.request_id, 'orphan' AS reason, x.* FROM (SELECT DISTINCT * FROM billed) x WHERE x.request_id NOT IN (SELECT request_id FROM req)
  UNION ALL
  SELECT 'driverrating' AS table_name, x.request_id, 'orphan' AS reason, x.* FROM (SELECT DISTINCT * FROM driverrating) x WHERE x.request_id NOT IN (SELECT request_id FROM req)
  UNION ALL
  SELECT 'clientrating' AS table_name, x.request_id, 'orphan' AS reason, x.* FROM (SELECT DISTINCT * FROM clientrating) x WHERE x.request_id NOT IN (SELECT request_id FROM req)
  UNION ALL SELECT 'dispatch', x.request_id, 'unknown_driver', x.* FROM dispatch x WHERE x.driver_id NOT IN (SELECT driver_id FROM driver)
  UNION ALL SELECT 'driverrating', x.request_id, 'bad_rating', x.* FROM (SELECT DISTINCT * FROM driverrating) x WHERE x.rating IS NOT NULL AND x.rating NOT BETWEEN 0 AND 5
  UNION ALL SELECT 'clientrating', x.request_id, 'bad_rating', x.* FROM (SELECT DISTINCT * FROM clientrating) x WHERE x.rating IS NOT NULL AND x.rating NOT BETWEEN 0 AND 5
)
SELECT table_name, request_id, reason, count(*)::BIGINT AS rows FROM flagged GROUP BY 1, 2, 3

-- Per table: rows, distinct rows, identical repeats, and keys with two or more distinct rows.
SELECT 'place' AS table_name, (SELECT count(*) FROM place)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM place))::BIGINT AS distinct_rows, ((SELECT count(*) FROM place) - (SELECT count(*) FROM (SELECT DISTINCT * FROM place)))::BIGINT AS repeated, (SELECT count(*) FROM (SELECT name FROM (SELECT DISTINCT * FROM place) GROUP BY name HAVING count(*) > 1))::BIGINT AS conflicting_keys
UNION ALL
SELECT 'client' AS table_name, (SELECT count(*) FROM client)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM client))::BIGINT AS distinct_rows, ((SELECT count(*) FROM client) - (SELECT count(*) FROM (SELECT DISTINCT * FROM client)))::BIGINT AS repeated, (SELECT count(*) FROM (SELECT client_id FROM (SELECT DISTINCT * FROM client) GROUP BY client_id HAVING count(*) > 1))::BIGINT AS conflicting_keys
UNION ALL
SELECT 'driver' AS table_name, (SELECT count(*) FROM driver)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM driver))::BIGINT AS distinct_rows, ((SELECT count(*) FROM driver) - (SELECT count(*) FROM (SELECT DISTINCT * FROM driver)))::BIGINT AS repeated, (SELECT count(*) FROM (SELECT driver_id FROM (SELECT DISTINCT * FROM driver) GROUP BY driver_id HAVING count(*) > 1))::BIGINT AS conflicting_keys
UNION ALL
SELECT 'request' AS table_name, (SELECT count(*) FROM request)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM request))::BIGINT AS distinct_rows, ((SELECT count(*) FROM request) - (SELECT count(*) FROM (SELECT DISTINCT * FROM request)))::BIGINT AS repeated, (SELECT count(*) FROM (SELECT request_id FROM (SELECT DISTINCT * FROM request) GROUP BY request_id HAVING count(*) > 1))::BIGINT AS conflicting_keys
UNION ALL
SELECT 'dispatch' AS table_name, (SELECT count(*) FROM dispatch)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM dispatch))::BIGINT AS distinct_rows, ((SELECT count(*) FROM dispatch) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dispatch)))::BIGINT AS repeated, (SELECT count(*) FROM (SELECT request_id FROM (SELECT DISTINCT * FROM dispatch) GROUP BY request_id HAVING count(*) > 1))::BIGINT AS conflicting_keys
UNION ALL
SELECT 'pickup' AS table_name, (SELECT count(*) FROM pickup)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM pickup))::BIGINT AS distinct_rows, ((SELECT count(*) FROM pickup) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pickup)))::BIGINT AS repeated, (SELECT count(*) FROM (SELECT request_id FROM (SELECT DISTINCT * FROM pickup) GROUP BY request_id HAVING count(*) > 1))::BIGINT AS conflicting_keys
UNION ALL
SELECT 'dropoff' AS table_name, (SELECT count(*) FROM dropoff)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM dropoff))::BIGINT AS distinct_rows, ((SELECT count(*) FROM dropoff) - (SELECT count(*) FROM (SELECT DISTINCT * FROM dropoff)))::BIGINT AS repeated, (SELECT count(*) FROM (SELECT request_id FROM (SELECT DISTINCT * FROM dropoff) GROUP BY request_id HAVING count(*) > 1))::BIGINT AS conflicting_keys
UNION ALL
SELECT 'billed' AS table_name, (SELECT count(*) FROM billed)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM billed))::BIGINT AS distinct_rows, ((SELECT count(*) FROM billed) - (SELECT count(*) FROM (SELECT DISTINCT * FROM billed)))::BIGINT AS repeated, (SELECT count(*) FROM (SELECT request_id FROM (SELECT DISTINCT * FROM billed) GROUP BY request_id HAVING count(*) > 1))::BIGINT AS conflicting_keys
UNION ALL
SELECT 'driverrating' AS table_name, (SELECT count(*) FROM driverrating)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM driverrating))::BIGINT AS distinct_rows, ((SELECT count(*) FROM driverrating) - (SELECT count(*) FROM (SELECT DISTINCT * FROM driverrating)))::BIGINT AS repeated, (SELECT count(*) FROM (SELECT request_id FROM (SELECT DISTINCT * FROM driverrating) GROUP BY request_id HAVING count(*) > 1))::BIGINT AS conflicting_keys
UNION ALL
SELECT 'clientrating' AS table_name, (SELECT count(*) FROM clientrating)::BIGINT AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM clientrating))::BIGINT AS distinct_rows, ((SELECT count(*) FROM clientrating) - (SELECT count(*) FROM (SELECT DISTINCT * FROM clientrating)))::BIGINT AS repeated, (SELECT count(*) FROM (SELECT request_id FROM (SELECT DISTINCT * FROM clientrating) GROUP BY request_id HAVING count(*) > 1))::BIGINT AS conflicting_keys

-- Per request month, distinct requests having a row in each stage table.
WITH req AS (SELECT DISTINCT request_id, datetime FROM request)
SELECT strftime(r.datetime, '%Y-%m') AS month, count(*)::BIGINT AS requests,
       count(*) FILTER (WHERE r.request_id IN (SELECT request_id FROM dispatch))::BIGINT AS dispatched,
       count(*) FILTER (WHERE r.request_id IN (SELECT request_id FROM pickup))::BIGINT AS picked_up,
       count(*) FILTER (WHERE r.request_id IN (SELECT request_id FROM dropoff))::BIGINT AS dropped_off,
       count(*) FILTER (WHERE r.request_id IN (SELECT request_id FROM billed))::BIGINT AS billed,
       count(*) FILTER (WHERE r.request_id IN (SELECT request_id FROM driverrating))::BIGINT AS driver_rated,
       count(*) FILTER (WHERE r.request_id IN (SELECT request_id FROM clientrating))::BIGINT AS client_rated
FROM req r GROUP BY 1

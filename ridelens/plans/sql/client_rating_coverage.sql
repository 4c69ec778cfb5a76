-- Per client: distinct drivers assigned, drivers it rated, undispatched requests.
WITH req AS (SELECT DISTINCT * FROM request),
     rides AS (
       SELECT r.client_id, r.request_id, d.driver_id, dr.request_id AS rated
       FROM req r LEFT JOIN dispatch d ON d.request_id = r.request_id
       LEFT JOIN driverrating dr ON dr.request_id = r.request_id
     ),
     per AS (
       SELECT client_id,
              count(DISTINCT driver_id) AS drivers,
              count(DISTINCT CASE WHEN rated IS NOT NULL THEN driver_id END) AS rated_drivers,
              count(DISTINCT CASE WHEN driver_id IS NULL THEN request_id END) AS undispatched
       FROM rides GROUP BY client_id
     )
SELECT client_id, drivers::BIGINT AS drivers, rated_drivers::BIGINT AS rated_drivers,
       undispatched::BIGINT AS undispatched,
       (drivers = rated_drivers AND drivers > 0 AND undispatched = 0) AS all_rated
FROM per

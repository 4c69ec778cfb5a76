-- Drivers with completed rides on two or more request dates: first date and the cutoff 4 days later.
WITH req AS (SELECT DISTINCT * FROM request),
     drp AS (SELECT DISTINCT * FROM dropoff),
     done AS (
       SELECT r.request_id, r.datetime, d.driver_id
       FROM req r JOIN dispatch d ON d.request_id = r.request_id JOIN drp o ON o.request_id = r.request_id
     ),
     cut AS (
       SELECT driver_id, min(CAST(datetime AS DATE)) AS first_day,
              min(CAST(datetime AS DATE)) + 4 AS cutoff,
              count(DISTINCT CAST(datetime AS DATE)) AS active_days
       FROM done GROUP BY 1 HAVING count(DISTINCT CAST(datetime AS DATE)) >= 2
     )
SELECT driver_id, first_day, cutoff, active_days::BIGINT AS active_days FROM cut

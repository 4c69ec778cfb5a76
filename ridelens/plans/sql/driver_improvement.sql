-- Early vs late mean ratings, averaged per driver then per training status.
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
     ),
     windows AS (
       SELECT c.driver_id,
              avg(CASE WHEN d.datetime < CAST(c.cutoff AS TIMESTAMP) THEN dr.rating END) AS early,
              count(CASE WHEN d.datetime < CAST(c.cutoff AS TIMESTAMP) THEN dr.rating END) AS early_n,
              avg(CASE WHEN d.datetime > CAST(c.cutoff AS TIMESTAMP) THEN dr.rating END) AS late,
              count(CASE WHEN d.datetime > CAST(c.cutoff AS TIMESTAMP) THEN dr.rating END) AS late_n,
              count(CASE WHEN d.datetime <> CAST(c.cutoff AS TIMESTAMP) THEN 1 END) AS rows_in
       FROM cut c JOIN done d ON d.driver_id = c.driver_id
       JOIN driverrating dr ON dr.request_id = d.request_id
       GROUP BY c.driver_id
     )
SELECT dv.trained AS type, count(dv.driver_id)::BIGINT AS count, avg(w.early)::DOUBLE AS early,
       avg(w.late)::DOUBLE AS late
FROM windows w LEFT JOIN driver dv ON dv.driver_id = w.driver_id
WHERE w.rows_in > 0
GROUP BY dv.trained
ORDER BY type ASC NULLS LAST

-- Client x dropoff-year cells whose completed ride count is among the 3 highest or 3 lowest distinct counts.
WITH req AS (SELECT DISTINCT * FROM request),
     drp AS (SELECT DISTINCT * FROM dropoff),
     counts AS (
       SELECT r.client_id, strftime(r.datetime, '%Y') AS year, count(*) AS rides
       FROM req r JOIN drp d ON d.request_id = r.request_id GROUP BY 1, 2
     ),
     years AS (SELECT DISTINCT strftime(datetime, '%Y') AS year FROM drp),
     grid AS (
       SELECT c.client_id, y.year, coalesce(k.rides, 0)::BIGINT AS rides
       FROM client c CROSS JOIN years y
       LEFT JOIN counts k ON k.client_id = c.client_id AND k.year = y.year
     ),
     vals AS (SELECT DISTINCT rides FROM grid),
     ranked AS (SELECT rides, dense_rank() OVER (ORDER BY rides DESC) AS hi,
                       dense_rank() OVER (ORDER BY rides ASC) AS lo FROM vals)
SELECT g.client_id, g.year, g.rides
FROM grid g JOIN ranked k ON k.rides = g.rides
WHERE k.hi <= 3 OR k.lo <= 3
ORDER BY rides DESC, year ASC

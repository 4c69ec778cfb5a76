-- The 3 highest and 3 lowest distinct yearly ride counts of the client x dropoff-year grid.
WITH req AS (SELECT DISTINCT * FROM request),
     drp AS (SELECT DISTINCT * FROM dropoff),
     counts AS (
       SELECT r.client_id, strftime(r.datetime, '%Y') AS year, count(*) AS rides
       FROM req r JOIN drp d ON d.request_id = r.request_id GROUP BY 1, 2
     ),
     years AS (SELECT DISTINCT strftime(datetime, '%Y') AS year FROM drp),
     grid AS (
       SELECT coalesce(k.rides, 0)::BIGINT AS rides
       FROM client c CROSS JOIN years y
       LEFT JOIN counts k ON k.client_id = c.client_id AND k.year = y.year
     ),
     vals AS (SELECT rides, count(*) AS cells FROM grid GROUP BY rides),
     ranked AS (SELECT rides, cells, row_number() OVER (ORDER BY rides DESC) AS hi,
                       row_number() OVER (ORDER BY rides ASC) AS lo FROM vals),
     skeleton AS (SELECT s.side, n.n FROM (VALUES ('highest'), ('lowest')) s(side),
                  (VALUES (1), (2), (3)) n(n))
SELECT s.side, s.n::INTEGER AS n, k.rides, coalesce(k.cells, 0)::BIGINT AS cells
FROM skeleton s
LEFT JOIN ranked k ON (s.side = 'highest' AND k.hi = s.n) OR (s.side = 'lowest' AND k.lo = s.n)

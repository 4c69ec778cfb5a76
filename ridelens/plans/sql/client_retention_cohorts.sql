-- Clients by month of first completed ride, counted in each later month in which they ride.
WITH req AS (SELECT DISTINCT * FROM request),
     drp AS (SELECT DISTINCT * FROM dropoff),
     active AS (
       SELECT DISTINCT r.client_id, year(r.datetime) * 12 + month(r.datetime) - 1 AS m
       FROM req r JOIN drp d ON d.request_id = r.request_id
     ),
     firsts AS (SELECT client_id, min(m) AS c FROM active GROUP BY 1)
SELECT printf('%04d-%02d', f.c // 12, f.c % 12 + 1) AS cohort, (a.m - f.c)::INTEGER AS age,
       count(*)::BIGINT AS clients
FROM active a JOIN firsts f ON f.client_id = a.client_id
GROUP BY f.c, a.m - f.c

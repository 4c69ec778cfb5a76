-- Per place and request month: completed rides departing from and arriving at it.
WITH req AS (SELECT DISTINCT * FROM request),
     drp AS (SELECT DISTINCT * FROM dropoff),
     rides AS (SELECT r.request_id, strftime(r.datetime, '%Y-%m') AS month, r.source, r.destination
               FROM req r JOIN drp o ON o.request_id = r.request_id),
     legs AS (
       SELECT source AS name, month, 1 AS dep, 0 AS arr FROM rides
       UNION ALL SELECT destination, month, 0, 1 FROM rides
     )
SELECT l.name, l.month, sum(dep)::BIGINT AS departures, sum(arr)::BIGINT AS arrivals
FROM legs l JOIN place p ON p.name = l.name
GROUP BY 1, 2

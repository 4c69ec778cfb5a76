-- Source-destination pairs with at least 1% of all completed rides (exact counts).
WITH req AS (SELECT DISTINCT * FROM request),
     drp AS (SELECT DISTINCT request_id FROM dropoff),
     pairs AS (
       SELECT r.source, r.destination, count(*) AS rides
       FROM req r JOIN drp o ON o.request_id = r.request_id
       WHERE r.source IS NOT NULL AND r.destination IS NOT NULL GROUP BY 1, 2
     )
SELECT source, destination, rides::DOUBLE AS rides FROM pairs
WHERE rides >= 0.01 * (SELECT sum(rides) FROM pairs)

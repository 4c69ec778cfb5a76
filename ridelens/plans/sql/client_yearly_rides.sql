-- Completed rides per client and request year.
WITH req AS (SELECT DISTINCT * FROM request), drp AS (SELECT DISTINCT * FROM dropoff)
SELECT r.client_id, year(r.datetime)::INTEGER AS year, count(DISTINCT r.request_id)::BIGINT AS rides
FROM req r JOIN drp d ON d.request_id = r.request_id
GROUP BY 1, 2

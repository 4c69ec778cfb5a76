-- Requests and completed rides per weekday (1 = Sunday) and hour of the request time.
WITH req AS (SELECT DISTINCT * FROM request), drp AS (SELECT DISTINCT request_id FROM dropoff)
SELECT (dayofweek(r.datetime) + 1)::INTEGER AS weekday, hour(r.datetime)::INTEGER AS hour,
       count(*)::BIGINT AS requests, count(d.request_id)::BIGINT AS completed
FROM req r LEFT JOIN drp d ON d.request_id = r.request_id
GROUP BY 1, 2

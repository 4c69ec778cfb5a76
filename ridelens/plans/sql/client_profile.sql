-- One summary row per client: requests, completed, active months, spend, ratings, first/last request.
WITH req AS (SELECT DISTINCT * FROM request),
     drp AS (SELECT DISTINCT request_id FROM dropoff),
     bil AS (SELECT DISTINCT * FROM billed),
     rides AS (
       SELECT r.client_id, r.request_id, r.datetime, d.request_id AS done, b.amount,
              dr.rating AS given, cr.rating AS received
       FROM req r
       LEFT JOIN drp d ON d.request_id = r.request_id
       LEFT JOIN bil b ON b.request_id = r.request_id
       LEFT JOIN driverrating dr ON dr.request_id = r.request_id
       LEFT JOIN clientrating cr ON cr.request_id = r.request_id
     ),
     per AS (
       SELECT client_id, count(DISTINCT request_id) AS requests, count(DISTINCT done) AS completed,
              count(DISTINCT CASE WHEN done IS NOT NULL THEN strftime(datetime, '%Y-%m') END) AS months_active,
              sum(amount) AS billed, avg(given) AS rating_given, avg(received) AS rating_received,
              min(datetime) AS first_request, max(datetime) AS last_request
       FROM rides GROUP BY client_id
     )
SELECT c.client_id, c.email,
       coalesce(p.requests, 0)::BIGINT AS requests, coalesce(p.completed, 0)::BIGINT AS completed,
       coalesce(p.months_active, 0)::BIGINT AS months_active,
       coalesce(p.billed, 0)::DECIMAL(22,2) AS billed,
       p.rating_given::DOUBLE AS rating_given, p.rating_received::DOUBLE AS rating_received,
       p.first_request, p.last_request
FROM client c LEFT JOIN per p ON p.client_id = c.client_id

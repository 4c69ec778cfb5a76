-- Per request month: requests, completed, active clients and drivers, billed total and mean bill.
WITH req AS (SELECT DISTINCT * FROM request),
     drp AS (SELECT DISTINCT request_id FROM dropoff),
     bil AS (SELECT DISTINCT * FROM billed)
SELECT strftime(r.datetime, '%Y-%m') AS month, count(*)::BIGINT AS requests,
       count(o.request_id)::BIGINT AS completed, count(DISTINCT r.client_id)::BIGINT AS clients,
       count(DISTINCT d.driver_id)::BIGINT AS drivers, sum(b.amount)::DECIMAL(22,2) AS billed,
       CASE WHEN count(b.amount) > 0 THEN sum(b.amount)::DOUBLE / count(b.amount) END AS avg_bill
FROM req r
LEFT JOIN drp o ON o.request_id = r.request_id
LEFT JOIN dispatch d ON d.request_id = r.request_id
LEFT JOIN bil b ON b.request_id = r.request_id
GROUP BY 1

-- Per request month: dispatched requests without a pickup, and the fees billed on them.
WITH req AS (SELECT DISTINCT * FROM request), bil AS (SELECT DISTINCT * FROM billed)
SELECT strftime(r.datetime, '%Y-%m') AS month, count(*)::BIGINT AS cancelled,
       count(b.amount)::BIGINT AS fee_rides, coalesce(sum(b.amount), 0)::DECIMAL(22,2) AS fees
FROM req r JOIN dispatch d ON d.request_id = r.request_id
LEFT JOIN bil b ON b.request_id = r.request_id
WHERE r.request_id NOT IN (SELECT request_id FROM pickup)
GROUP BY 1

-- Billed total and billed ride count per client and request year.
WITH req AS (SELECT DISTINCT * FROM request), bil AS (SELECT DISTINCT * FROM billed)
SELECT r.client_id, year(r.datetime)::INTEGER AS year, sum(b.amount)::DECIMAL(22,2) AS billed,
       count(*)::BIGINT AS rides
FROM req r JOIN bil b ON b.request_id = r.request_id
GROUP BY 1, 2

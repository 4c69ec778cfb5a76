-- Per client row: 2014 and 2015 billed totals and billed ride counts, with the changes.
WITH req AS (SELECT DISTINCT * FROM request),
     bil AS (SELECT DISTINCT * FROM billed),
     per AS (
       SELECT r.client_id,
              sum(CASE WHEN year(r.datetime) = 2014 THEN b.amount END) AS b0,
              sum(CASE WHEN year(r.datetime) = 2015 THEN b.amount END) AS b1,
              count(CASE WHEN year(r.datetime) = 2014 THEN 1 END) AS r0,
              count(CASE WHEN year(r.datetime) = 2015 THEN 1 END) AS r1
       FROM req r JOIN bil b ON b.request_id = r.request_id GROUP BY 1
     )
SELECT c.client_id,
       coalesce(p.b0, 0)::DECIMAL(22,2) AS billed_2014,
       coalesce(p.b1, 0)::DECIMAL(22,2) AS billed_2015,
       (coalesce(p.b1, 0) - coalesce(p.b0, 0))::DECIMAL(23,2) AS billed_change,
       coalesce(p.r0, 0)::BIGINT AS rides_2014,
       coalesce(p.r1, 0)::BIGINT AS rides_2015,
       (coalesce(p.r1, 0) - coalesce(p.r0, 0))::BIGINT AS rides_change
FROM client c LEFT JOIN per p ON p.client_id = c.client_id

-- Big spenders before 2014 whose billed rides fell from 2014 to 2015 (must ride in 2015).
WITH req AS (SELECT DISTINCT * FROM request),
     bil AS (SELECT DISTINCT * FROM billed),
     per AS (
       SELECT r.client_id,
              sum(CASE WHEN year(r.datetime) < 2014 THEN b.amount END) AS b,
              count(CASE WHEN year(r.datetime) = 2014 THEN 1 END) AS n14,
              count(CASE WHEN year(r.datetime) = 2015 THEN 1 END) AS n15
       FROM req r JOIN bil b ON b.request_id = r.request_id
       GROUP BY r.client_id
     )
SELECT c.client_id,
       concat_ws(' ', c.firstname, c.surname) AS name,
       coalesce(c.email, 'unknown') AS email,
       p.b::DECIMAL(22,2) AS billed,
       (p.n14 - p.n15)::BIGINT AS decline
FROM per p JOIN client c ON c.client_id = p.client_id
WHERE p.b > 500 AND p.n14 BETWEEN 1 AND 10 AND p.n15 >= 1 AND p.n15 < p.n14

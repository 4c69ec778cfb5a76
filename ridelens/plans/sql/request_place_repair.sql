-- Requests with place texts put right where one place name fits up to letter case and outer white space.
WITH names AS (SELECT DISTINCT name, lower(trim(name, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS plain
               FROM place WHERE name IS NOT NULL),
     fits AS (SELECT plain, min(name) AS name FROM names GROUP BY plain HAVING count(*) = 1),
     texts AS (SELECT source AS text FROM request UNION SELECT destination FROM request),
     states AS (
       SELECT t.text, CASE WHEN n.name IS NULL AND f.name IS NOT NULL THEN f.name ELSE t.text END AS name,
              CASE WHEN t.text IS NULL THEN 'missing' WHEN n.name IS NOT NULL THEN 'exact'
                   WHEN f.name IS NOT NULL THEN 'repaired' ELSE 'unknown' END AS state
       FROM texts t LEFT JOIN names n ON n.name = t.text
       LEFT JOIN fits f ON f.plain = lower(trim(t.text, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))
     )
SELECT r.request_id, r.client_id, r.datetime, s.name AS source, d.name AS destination,
       s.state AS source_state, d.state AS destination_state
FROM (SELECT DISTINCT * FROM request) r
JOIN states s ON s.text IS NOT DISTINCT FROM r.source
JOIN states d ON d.text IS NOT DISTINCT FROM r.destination

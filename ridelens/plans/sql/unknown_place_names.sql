-- Request texts matching no place name, per role, with a trimmed case-insensitive suggestion.
WITH req AS (SELECT DISTINCT * FROM request),
     uses AS (
       SELECT request_id, source AS name, 'source' AS role FROM req WHERE source IS NOT NULL
       UNION ALL SELECT request_id, destination, 'destination' FROM req WHERE destination IS NOT NULL
     ),
     unknown AS (
       SELECT name, role, count(DISTINCT request_id) AS requests FROM uses
       WHERE name NOT IN (SELECT name FROM place) GROUP BY 1, 2
     ),
     lookup AS (
       SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS norm,
              CASE WHEN count(*) = 1 THEN min(name) END AS suggestion
       FROM place GROUP BY 1
     )
SELECT u.name, u.role, u.requests::BIGINT AS requests, l.suggestion
FROM unknown u LEFT JOIN lookup l ON l.norm = lower(regexp_replace(u.name, '^\s+|\s+$', '', 'g'))

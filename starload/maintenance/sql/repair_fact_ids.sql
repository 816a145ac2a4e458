-- Which renumbered row gets which id is open.
WITH counted AS (
    SELECT *, request_id AS old_request_id, count(*) AS copies FROM fact_request GROUP BY ALL
), keepers AS (
    SELECT DISTINCT ON (request_id) * FROM counted ORDER BY ALL NULLS FIRST
)
SELECT *, false AS renumbered FROM keepers
UNION ALL
SELECT * REPLACE (
    (SELECT greatest(max(request_id), 0) FROM fact_request) + row_number() OVER () AS request_id
), true
FROM (FROM counted EXCEPT FROM keepers)

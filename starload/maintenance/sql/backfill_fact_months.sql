WITH staged AS (FROM {{last_versions}} WHERE open_date BETWEEN '2023-11-01' AND '2023-12-31')
SELECT *, true AS rebuilt FROM {{resolved_facts}}
UNION ALL
SELECT *, false FROM fact_request WHERE (open_date BETWEEN '2023-11-01' AND '2023-12-31') IS NOT TRUE

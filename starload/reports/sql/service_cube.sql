WITH facts AS (
    SELECT *, if(year(open_date) BETWEEN 2015 AND 2040, year(open_date), -1) AS open_year
    FROM {{described_facts}}
)
SELECT open_year, source, department,
    count(*) AS requests,
    count(DISTINCT nullif(case_enquiry_id, '')) AS cases,
    count(*) FILTER (status = 'OPEN') AS open_requests,
    count(*) FILTER (on_time = 'OVERDUE') AS overdue_requests
FROM facts
GROUP BY CUBE (open_year, source, department)
HAVING requests > 0

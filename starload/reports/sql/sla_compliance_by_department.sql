WITH assessed AS (
    SELECT department, year(open_date) AS open_year, on_time, CASE
        WHEN sla_date IS NULL THEN 'no_target'
        WHEN close_date <= sla_date THEN 'met'
        WHEN close_date IS NOT NULL OR sla_date < '2024-01-01' THEN 'missed'
        ELSE 'pending'
    END AS result
    FROM {{described_facts}}
)
SELECT department, open_year,
    count(*) AS requests,
    count(*) FILTER (result = 'no_target') AS no_target,
    count(*) FILTER (result = 'met') AS met,
    count(*) FILTER (result = 'missed') AS missed,
    count(*) FILTER (result = 'pending') AS pending,
    met / nullif(met + missed, 0) AS met_share,
    count(*) FILTER (result = 'met' AND on_time = 'OVERDUE' OR result = 'missed' AND on_time = 'ONTIME')
        AS mislabelled
FROM assessed
GROUP BY department, open_year

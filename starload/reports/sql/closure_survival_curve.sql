WITH followed AS (
    SELECT department, close_date < '2024-01-01' AS is_closed,
        if(is_closed, close_date::DATE, DATE '2024-01-01') - open_date AS days
    FROM {{described_facts}}
    WHERE open_date < '2024-01-01' AND days >= 0
), steps AS (
    SELECT department, s.days, count(*) AS at_risk, count(*) FILTER (is_closed AND f.days = s.days) AS closed
    FROM (SELECT DISTINCT department, days FROM followed WHERE is_closed) s
    JOIN followed f USING (department)
    WHERE f.days >= s.days
    GROUP BY ALL
)
SELECT *, product(1 - closed / at_risk) OVER (PARTITION BY department ORDER BY days) AS still_open
FROM steps

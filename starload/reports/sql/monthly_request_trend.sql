WITH facts AS (
    SELECT department, date_trunc('month', open_date)::DATE AS month
    FROM {{described_facts}}
    WHERE year(open_date) BETWEEN 2015 AND 2040
), grid AS (
    FROM (SELECT DISTINCT department FROM facts),
        (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM facts)
), counts AS (
    SELECT department, month, count(facts.month) AS requests
    FROM grid LEFT JOIN facts USING (department, month)
    GROUP BY ALL
)
SELECT c.*,
    sum(c.requests) OVER (PARTITION BY c.department, year(c.month) ORDER BY c.month)::BIGINT
        AS year_to_date,
    b.requests AS requests_year_before,
    (c.requests - b.requests) / nullif(b.requests, 0) AS yearly_growth
FROM counts c
LEFT JOIN counts b ON b.department = c.department AND b.month = c.month - INTERVAL 1 YEAR

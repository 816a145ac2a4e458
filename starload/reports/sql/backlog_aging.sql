WITH waiting AS (
    SELECT *, DATE '2024-01-01' - open_date AS age
    FROM {{described_facts}}
    WHERE open_date < '2024-01-01' AND (close_date < '2024-01-01') IS NOT TRUE
)
SELECT department, queue,
    count(*) AS waiting,
    count(*) FILTER (age <= 7) AS up_to_7,
    count(*) FILTER (age BETWEEN 8 AND 30) AS up_to_30,
    count(*) FILTER (age BETWEEN 31 AND 90) AS up_to_90,
    count(*) FILTER (age > 90) AS over_90,
    count(*) FILTER (sla_date < '2024-01-01') AS past_target,
    max(age) AS oldest_days
FROM waiting
GROUP BY ALL

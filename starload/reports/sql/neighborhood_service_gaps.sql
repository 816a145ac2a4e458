WITH assessed AS (
    SELECT neighborhood, close_date > sla_date AS is_late,
        avg(is_late::INTEGER) OVER (PARTITION BY type) AS rate
    FROM {{described_facts}}
    WHERE is_late IS NOT NULL
)
SELECT neighborhood,
    count(*) AS closed_requests,
    count(*) FILTER (is_late) AS closed_late,
    sum(rate) AS expected_late,
    closed_late / nullif(expected_late, 0) AS late_ratio,
    (closed_late - expected_late) / nullif(sqrt(sum(rate * (1 - rate))), 0) AS z_score
FROM assessed
GROUP BY neighborhood

WITH counts AS (
    SELECT floor((latitude * 1000000000)::BIGINT / 5000000)::BIGINT AS cell_y,
        floor((longitude * 1000000000)::BIGINT / 5000000)::BIGINT AS cell_x,
        type, count(*) AS n, count(*) FILTER (on_time = 'OVERDUE') AS overdue
    FROM {{described_facts}}
    WHERE is_usable
    GROUP BY ALL
)
SELECT cell_y, cell_x,
    sum(n)::BIGINT AS requests,
    sum(overdue)::BIGINT AS overdue_requests,
    first(type ORDER BY n DESC, type) AS top_type,
    max(n) AS top_type_requests
FROM counts
GROUP BY ALL

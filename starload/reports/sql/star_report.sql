SELECT source, neighborhood,
    count(*) AS requests,
    count(*) FILTER (status = 'OPEN') AS open_requests,
    count(*) FILTER (on_time = 'OVERDUE') AS overdue_requests
FROM {{described_facts}}
GROUP BY ALL

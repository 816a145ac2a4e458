SELECT coalesce(department, 'Not Available') AS department,
    coalesce(queue, 'Not Available') AS queue,
    count(*) AS open_cases,
    count(*) FILTER (on_time = 'OVERDUE') AS overdue_cases,
    min(open_date) AS oldest_open_date
FROM {{last_versions}}
WHERE case_status = 'OPEN'
GROUP BY ALL

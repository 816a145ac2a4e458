SELECT coalesce(source, 'Not Available') AS source,
    count(*) AS requests,
    count(*) FILTER (on_time = 'OVERDUE') AS overdue_requests,
    overdue_requests / requests AS overdue_share
FROM {{stage_from_parquet}}
GROUP BY 1

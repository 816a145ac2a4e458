SELECT date_trunc('hour', open_date + to_milliseconds(coalesce(open_time, 0))) AS hour_start,
    coalesce(source, 'Not Available') AS source,
    count(DISTINCT case_enquiry_id) AS cases
FROM {{typed_silver}}
WHERE case_enquiry_id <> '' AND open_date IS NOT NULL
GROUP BY ALL

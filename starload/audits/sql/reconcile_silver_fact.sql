WITH latest AS (
    SELECT *, closed_date + to_milliseconds(coalesce(closed_time, 0)) AS close_date
    FROM {{numbered_versions}}
    WHERE version_no = versions
)
SELECT case_enquiry_id, coalesce(max(versions), 0) AS silver_rows, count(request_id) AS fact_rows,
    CASE
        WHEN fact_rows = 0 THEN 'only_silver'
        WHEN silver_rows = 0 THEN 'only_fact'
        WHEN bool_or(
            (l.open_date, l.case_status, l.on_time, l.close_date)
            IS NOT DISTINCT FROM (f.open_date, f.status, f.on_time, f.close_date)
        ) THEN 'current'
        ELSE 'outdated'
    END AS finding
FROM latest l FULL JOIN fact_request f USING (case_enquiry_id)
WHERE case_enquiry_id <> ''
GROUP BY case_enquiry_id

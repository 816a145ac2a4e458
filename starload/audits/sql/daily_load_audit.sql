WITH loads AS (
    SELECT db_created_datetime::DATE AS load_date,
        count(*) AS row_count,
        count(DISTINCT nullif(case_enquiry_id, '')) AS cases
    FROM {{typed_silver}}
    GROUP BY ALL
)
SELECT loads.*,
    count(version_no) AS new_cases,
    count(*) FILTER (load_date - open_date > 2) AS late_cases,
    max(load_date - open_date) AS max_lag_days
FROM loads LEFT JOIN {{numbered_versions}} ON version_no = 1 AND db_created_datetime::DATE = load_date
GROUP BY ALL

WITH starts AS (
    FROM {{numbered_versions}}
    QUALIFY [case_status, department, queue] IS DISTINCT FROM
        lag([case_status, department, queue]) OVER (PARTITION BY case_enquiry_id ORDER BY version_no)
)
SELECT case_enquiry_id, row_number() OVER periods AS period_no, case_status, department, queue,
    db_created_datetime AS valid_from,
    lead(db_created_datetime) OVER periods AS valid_to,
    valid_to IS NULL AS is_current
FROM starts
WINDOW periods AS (PARTITION BY case_enquiry_id ORDER BY version_no)

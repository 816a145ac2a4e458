WITH labelled AS (
    FROM {{numbered_versions}} WHERE case_status IN ('OPEN', 'CLOSED')
), closures AS (
    SELECT coalesce(department, 'Not Available') AS department, (
        SELECT min(epoch_ms(later.db_created_datetime)) // 1000
        FROM labelled later
        WHERE later.case_enquiry_id = v.case_enquiry_id
            AND later.version_no > v.version_no
            AND later.case_status = 'OPEN'
    ) - epoch_ms(db_created_datetime) // 1000 AS seconds_closed
    FROM labelled v
    QUALIFY case_status = 'CLOSED'
        AND lag(case_status, 1, 'OPEN') OVER (PARTITION BY case_enquiry_id ORDER BY version_no) = 'OPEN'
)
SELECT department,
    count(*) AS closures,
    count(seconds_closed) AS reopened,
    reopened / closures AS reopened_share,
    avg(seconds_closed) / 86400 AS mean_days_closed
FROM closures c
GROUP BY department

WITH builds AS (
    SELECT DISTINCT ON (is_final, case_enquiry_id) *
    FROM {{numbered_versions}}, (VALUES (false), (true)) build (is_final)
    WHERE is_final OR db_created_datetime < '2025-12-01'
    ORDER BY version_no DESC
), summaries AS (
    SELECT is_final, open_date, coalesce(department, 'Not Available') AS department,
        count(*) AS cases,
        count(*) FILTER (case_status = 'OPEN') AS open_cases,
        count(*) FILTER (on_time = 'OVERDUE') AS overdue_cases
    FROM builds
    GROUP BY ALL
)
SELECT * EXCLUDE (is_final), count(*) = 1 AS changed
FROM summaries
GROUP BY ALL
HAVING bool_or(is_final)

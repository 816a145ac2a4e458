WITH reports AS (
    SELECT DISTINCT case_enquiry_id, location_street_name, type,
        open_date + to_milliseconds(coalesce(open_time, 0)) AS opened
    FROM {{typed_silver}}
    WHERE case_enquiry_id <> '' AND COLUMNS('^(open_date|location_street_name|type)$') IS NOT NULL
), marked AS (
    SELECT *, opened - INTERVAL 6 HOUR > lag(opened) OVER (
        PARTITION BY location_street_name, type ORDER BY opened
    ) AS follows_gap
    FROM reports
), numbered AS (
    SELECT *, count(*) FILTER (follows_gap) OVER (
        PARTITION BY location_street_name, type ORDER BY opened
    ) AS burst
    FROM marked
)
SELECT location_street_name, type,
    min(opened) AS first_opened, max(opened) AS last_opened, count(*) AS reports
FROM numbered
GROUP BY location_street_name, type, burst
HAVING count(*) > 1

WITH moments AS (
    SELECT *,
        open_date + to_milliseconds(coalesce(open_time, 0)) AS opened,
        sla_target_date + to_milliseconds(coalesce(sla_target_time, 0)) AS target,
        closed_date + to_milliseconds(coalesce(closed_time, 0)) AS closed
    FROM {{typed_silver}}
), assessed AS (
    SELECT regexp_full_match(case_enquiry_id, '[\x00-\x20]*') AS blank_id,
        open_date IS NULL AS no_open_date,
        year(least(opened, target, closed)) < 2015 OR year(greatest(opened, target, closed)) > 2040
            AS outside_calendar,
        closed < opened AS closed_before_open,
        case_status = 'CLOSED' AND closed IS NULL OR case_status = 'OPEN' AND closed IS NOT NULL
            AS status_conflict,
        on_time = 'ONTIME' AND closed > target OR on_time = 'OVERDUE' AND closed <= target
            AS label_conflict,
        latitude IS NULL OR longitude IS NULL AS no_point,
        NOT no_point AND (abs(latitude) > 90 OR abs(longitude) > 180 OR latitude = 0 AND longitude = 0)
            AS bad_point
    FROM moments
)
SELECT rule, count(*) FILTER (is_broken) AS violations, violations / count(*) AS share
FROM assessed UNPIVOT INCLUDE NULLS (is_broken FOR rule IN (COLUMNS(*)))
GROUP BY rule

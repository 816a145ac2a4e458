WITH cases AS (
    SELECT case_enquiry_id,
        coalesce(department, 'Not Available') AS department,
        sla_target_date + to_milliseconds(coalesce(sla_target_time, 0)) AS target,
        closed_date + to_milliseconds(coalesce(closed_time, 0)) AS closed
    FROM {{last_versions}}
)
SELECT cases.*,
    if(closed IS NULL, 'still_open', 'closed_late') AS state,
    date_diff('second', target, coalesce(closed, clock)) AS seconds_late
FROM cases, (SELECT max(db_created_datetime)::DATE::TIMESTAMP AS clock FROM {{typed_silver}})
WHERE coalesce(closed, clock) > target

-- The sound ones among the enclosing statement's `records`, as silver rows.
SELECT coalesce(case_enquiry_id, '') AS case_enquiry_id,
    try_cast(open_dt[:10] AS DATE) AS open_date,
    epoch_ms(try_cast(open_dt[12:] AS TIME)) AS open_time,
    try_cast(sla_target_dt[:10] AS DATE) AS sla_target_date,
    epoch_ms(try_cast(sla_target_dt[12:] AS TIME)) AS sla_target_time,
    try_cast(closed_dt[:10] AS DATE) AS closed_date,
    epoch_ms(try_cast(closed_dt[12:] AS TIME)) AS closed_time,
    upper(replace(COLUMNS('^(on_time|case_status)$'), 'ß', 'SS')),
    closure_reason[:255] AS closure_reason,
    upper(replace(COLUMNS('^(case_title|subject|reason|type|queue|department|location)$'), 'ß', 'SS')),
    upper(replace(COLUMNS('^(.*_district|neighborhood|ward|precinct|.*_street_name)$'), 'ß', 'SS')),
    printf('%05d', try_cast(location_zipcode AS INTEGER)) AS location_zipcode,
    try_cast(latitude AS DOUBLE) AS latitude,
    try_cast(longitude AS DOUBLE) AS longitude,
    upper(replace(source, 'ß', 'SS')) AS source,
    TIMESTAMP '2026-07-01 00:00:00' AS db_created_datetime,
    NULL::TIMESTAMP AS db_modified_datetime,
    'system' AS created_by,
    '' AS modified_by,
    1 AS process_id
FROM {{checked_records}}
WHERE failure IS NULL

-- The enclosing statement's `records`, trimmed, with the first check that each fails.
WITH trimmed AS (
    SELECT file_name, line_no, line, is_whole, case_enquiry_id, nullif(regexp_replace(
        COLUMNS(* EXCLUDE (file_name, line_no, line, is_whole, case_enquiry_id)),
        '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'
    ), '')
    FROM records
), assessed AS (
    SELECT *,
        coalesce(strftime(try_strptime(COLUMNS('^.*_dt$'), '%Y-%m-%d %H:%M:%S'), '%Y-%m-%d %H:%M:%S'), '')
            <> COLUMNS('^.*_dt$') AS "bad_\0",
        NOT regexp_full_match(COLUMNS('^.*itude$'), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AS "bad_\0"
    FROM trimmed
)
SELECT *, CASE
    WHEN NOT is_whole THEN 'field_count'
    WHEN bad_open_dt THEN 'open_dt'
    WHEN bad_sla_target_dt THEN 'sla_target_dt'
    WHEN bad_closed_dt THEN 'closed_dt'
    WHEN NOT regexp_full_match(location_zipcode, '[+-]?\d+')
        OR location_zipcode IS NOT NULL AND try_cast(location_zipcode AS INTEGER) IS NULL
        THEN 'location_zipcode'
    WHEN bad_latitude THEN 'latitude'
    WHEN bad_longitude THEN 'longitude'
END AS failure
FROM assessed

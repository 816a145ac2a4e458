SELECT case_enquiry_id, COLUMNS('^.*itude$') AS "raw_\0", try_cast(regexp_extract(
    COLUMNS('^.*itude$'), '^[\x00-\x20]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\x00-\x20]*$', 1
) AS DOUBLE)
FROM {{drop_repeated_headers}}

-- The enclosing statement's `staged` rows as new facts. Which of them gets which id is open.
SELECT (SELECT greatest(max(request_id), 0) FROM fact_request) + row_number() OVER () AS request_id,
    case_enquiry_id, open_date, sla_date, close_date, COLUMNS('_(date|time)_key$'),
    coalesce(request_dtl_key, -1) AS request_dtl_key,
    if(source = 'Not Available', -1, coalesce(source_key, -1)) AS source_key,
    coalesce(location_key, -1) AS location_key,
    coalesce(location_dtl_key, -1) AS location_dtl_key,
    closure_reason, status, on_time
FROM {{rows_with_stored_keys}}

SELECT case_enquiry_id, closure_reason AS raw_closure_reason,
    nullif(regexp_replace(closure_reason, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), '')[:255]
        AS closure_reason
FROM {{drop_repeated_headers}}

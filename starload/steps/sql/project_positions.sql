SELECT * EXCLUDE (unused_13, unused_14, unused_28)
    REPLACE (coalesce(case_enquiry_id, '') AS case_enquiry_id)
FROM {{drop_repeated_headers}}

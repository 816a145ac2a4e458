WITH staged AS {{typed_silver}}
SELECT case_enquiry_id, request_dtl_key FROM {{resolved_facts}}

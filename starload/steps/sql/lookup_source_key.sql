WITH staged AS {{typed_silver}}
SELECT case_enquiry_id, source_key FROM {{resolved_facts}}

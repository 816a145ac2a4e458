WITH staged AS {{typed_silver}}
SELECT case_enquiry_id, location_key FROM {{resolved_facts}}

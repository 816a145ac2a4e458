WITH staged AS (FROM {{typed_silver}} ANTI JOIN fact_request USING (case_enquiry_id))
FROM {{resolved_facts}}

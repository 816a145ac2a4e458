SELECT * FROM bronze_requests WHERE lower(case_enquiry_id) IS DISTINCT FROM 'case_enquiry_id'

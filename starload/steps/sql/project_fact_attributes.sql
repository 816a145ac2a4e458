SELECT case_enquiry_id, closure_reason, case_status AS status, on_time FROM silver_requests

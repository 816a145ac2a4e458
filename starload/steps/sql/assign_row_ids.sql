SELECT case_enquiry_id,
    (SELECT greatest(max(request_id), 0) FROM fact_request)
        + row_number() OVER (ORDER BY case_enquiry_id) AS request_id
FROM silver_requests

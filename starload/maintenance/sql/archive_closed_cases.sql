SELECT *,
    case_enquiry_id <> ''
        AND case_enquiry_id NOT IN (SELECT case_enquiry_id FROM silver_requests)
        AND bool_and(
            coalesce(close_date < TIMESTAMP '2023-12-01', false)
                AND request_id < (SELECT max(request_id) FROM fact_request)
        ) OVER (PARTITION BY case_enquiry_id) AS archived
FROM fact_request

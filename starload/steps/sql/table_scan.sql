FROM fact_request

FROM silver_requests

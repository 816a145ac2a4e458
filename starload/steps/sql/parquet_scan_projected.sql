SELECT source FROM silver_requests

FROM silver_requests UNION ALL FROM {{parquet_sink}}

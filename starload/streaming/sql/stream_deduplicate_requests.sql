SELECT DISTINCT * EXCLUDE (db_created_datetime, db_modified_datetime, created_by, modified_by, process_id)
FROM silver_requests

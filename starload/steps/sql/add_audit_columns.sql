SELECT case_enquiry_id, db_created_datetime, db_modified_datetime, created_by, modified_by, process_id
FROM {{stage_from_parquet}}

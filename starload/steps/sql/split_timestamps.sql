SELECT case_enquiry_id, open_date, sla_target_date, closed_date, open_time, sla_target_time, closed_time
FROM {{stage_from_parquet}}

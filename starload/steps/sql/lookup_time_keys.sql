SELECT case_enquiry_id, raw.open_time, raw.sla_target_time, raw.closed_time, COLUMNS('_time_key$')
FROM {{raw_and_formed}}

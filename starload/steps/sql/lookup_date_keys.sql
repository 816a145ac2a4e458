SELECT case_enquiry_id, open_date, raw.sla_target_date, raw.closed_date, COLUMNS('_date_key$')
FROM {{raw_and_formed}}

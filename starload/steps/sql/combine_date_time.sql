SELECT case_enquiry_id, open_date, sla_date, close_date FROM {{formed_silver}}

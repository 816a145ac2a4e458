SELECT case_enquiry_id, raw.ward AS raw_ward, ward FROM {{raw_and_formed}}

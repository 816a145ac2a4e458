SELECT case_enquiry_id, raw.location_street_name, street_name1, street_name2 FROM {{raw_and_formed}}

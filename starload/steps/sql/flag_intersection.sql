SELECT case_enquiry_id, raw.location_street_name, street_name1, street_name2, is_intersection
FROM {{raw_and_formed}}

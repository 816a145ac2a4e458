SELECT case_enquiry_id, raw.latitude AS raw_latitude, raw.longitude AS raw_longitude, latitude, longitude
FROM {{raw_and_formed}}

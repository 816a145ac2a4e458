SELECT case_enquiry_id, on_time, case_status, case_title, subject, reason, type, queue, department,
    location, fire_district, pwd_district, city_council_district, police_district, neighborhood,
    neighborhood_services_district, ward, precinct, location_street_name, source
FROM {{stage_from_parquet}}

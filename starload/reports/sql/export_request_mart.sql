SELECT request_id, case_enquiry_id, open_date, sla_date, close_date, closure_reason, status, on_time,
    nullif(open_date_key, -1) // 10000 AS open_year,
    nullif(open_date_key, -1) // 100 % 100 AS open_month,
    nullif(open_time_key, -1) // 10000 AS open_hour,
    source, case_title, subject, reason, type, department, queue,
    street_name1, street_name2, neighborhood, zipcode, latitude, longitude,
    neighborhood_services_district, police_district, fire_district, pwd_district,
    city_council_district, ward, precinct
FROM {{described_facts}}

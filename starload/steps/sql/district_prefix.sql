SELECT case_enquiry_id, raw.police_district AS raw_police_district,
    raw.pwd_district AS raw_pwd_district, police_district, pwd_district
FROM {{raw_and_formed}}

SELECT case_enquiry_id, case_title, subject, reason, type, department, queue,
    street_name1, street_name2, neighborhood, zipcode, latitude, longitude,
    COLUMNS('_district$'), ward, precinct
FROM {{formed_silver}}

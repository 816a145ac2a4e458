-- The typed rows of each case, numbered in the order in which they were staged.
SELECT *, row_number() OVER (
    PARTITION BY case_enquiry_id
    ORDER BY db_created_datetime, open_date NULLS FIRST, open_time NULLS FIRST,
        sla_target_date NULLS FIRST, sla_target_time NULLS FIRST, closed_date NULLS FIRST,
        closed_time NULLS FIRST, on_time NULLS FIRST, case_status NULLS FIRST,
        closure_reason NULLS FIRST, case_title NULLS FIRST, subject NULLS FIRST, reason NULLS FIRST,
        type NULLS FIRST, queue NULLS FIRST, department NULLS FIRST, location NULLS FIRST,
        fire_district NULLS FIRST, pwd_district NULLS FIRST, city_council_district NULLS FIRST,
        police_district NULLS FIRST, neighborhood NULLS FIRST,
        neighborhood_services_district NULLS FIRST, ward NULLS FIRST, precinct NULLS FIRST,
        location_street_name NULLS FIRST, location_zipcode NULLS FIRST, latitude NULLS FIRST,
        longitude NULLS FIRST, source NULLS FIRST, db_modified_datetime NULLS FIRST,
        created_by NULLS FIRST, modified_by NULLS FIRST, process_id
) AS version_no, count(*) OVER (PARTITION BY case_enquiry_id) AS versions
FROM {{typed_silver}}
WHERE case_enquiry_id <> ''

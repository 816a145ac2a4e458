SELECT case_enquiry_id, location_zipcode AS raw_location_zipcode,
    printf('%05d', try_cast(
        regexp_extract(location_zipcode, '^[\x00-\x20]*([+-]?\d+)[\x00-\x20]*$', 1) AS INTEGER
    )) AS location_zipcode
FROM {{drop_repeated_headers}}

-- Every fact with the attributes of its keys, and the moment at which it was opened.
SELECT f.*, street_name2, zipcode, latitude, longitude, is_usable,
    coalesce(
        COLUMNS('^(source|case_title|subject|reason|type|department|queue|neighborhood)$'),
        'Not Available'
    ),
    coalesce(COLUMNS('^(street_name1|police_district|pwd_district|precinct)$'), 'UNKNOWN'),
    coalesce(COLUMNS('^((neighborhood_services|fire|city_council)_district|ward)$'), -1),
    open_date + to_seconds(CASE
        WHEN open_time_key = -1 THEN 0
        ELSE open_time_key // 10000 * 3600 + open_time_key // 100 % 100 * 60 + open_time_key % 100
    END) AS opened
FROM fact_request f
LEFT JOIN {{source_by_key}} USING (source_key)
LEFT JOIN {{request_dtl_by_key}} USING (request_dtl_key)
LEFT JOIN {{location_by_key}} USING (location_key)
LEFT JOIN {{location_dtl_by_key}} USING (location_dtl_key)

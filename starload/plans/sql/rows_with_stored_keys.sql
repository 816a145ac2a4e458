-- The enclosing statement's `staged` rows, formed, with the smallest stored key of each member.
SELECT r.*,
    (SELECT min(source_key) FROM dim_source d WHERE d.source = r.source) AS source_key,
    (
        SELECT min(request_dtl_key) FROM dim_request_dtl d
        WHERE (d.case_title, d.subject, d.reason, d.type, d.department, d.queue)
            = (r.case_title, r.subject, r.reason, r.type, r.department, r.queue)
    ) AS request_dtl_key,
    (
        SELECT min(location_key) FROM dim_location d
        WHERE (d.street_name1, d.street_name2, d.neighborhood, d.zipcode, d.latitude, d.longitude)
            IS NOT DISTINCT FROM
            (r.street_name1, r.street_name2, r.neighborhood, r.zipcode, r.latitude, r.longitude)
    ) AS location_key,
    (
        SELECT min(location_dtl_key) FROM dim_location_dtl d
        WHERE (d.neighborhood_services_district, d.police_district, d.fire_district, d.pwd_district)
            = (r.neighborhood_services_district, r.police_district, r.fire_district, r.pwd_district)
            AND (d.city_council_district, d.ward, d.precinct)
            = (r.city_council_district, r.ward, r.precinct)
    ) AS location_dtl_key
FROM {{formed_rows}} r

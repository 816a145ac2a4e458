-- The enclosing statement's typed `staged` rows as facts with their four members.
WITH trimmed AS (
    SELECT COLUMNS('^(case_enquiry_id|(open|sla_target|closed)_(date|time)|.*itude)$'),
        closure_reason, case_status, on_time,
        regexp_replace(
            COLUMNS('^(case_title|subject|reason|type|queue|department|source|neighborhood)$'),
            '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'
        ).replace('ß', 'SS').upper(),
        regexp_replace(
            COLUMNS('^(.*_district|ward|precinct|location_street_name|location_zipcode)$'),
            '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'
        )
    FROM (SELECT * REPLACE (replace(ward, 'WARD ', '') AS ward) FROM staged)
), parsed AS (
    SELECT *,
        contains(location_street_name, 'INTERSECTION') AS splits,
        split_part(location_street_name, '&', 1)[13:] AS piece1,
        split_part(location_street_name, '&', 2) AS piece2,
        coalesce(try_cast(regexp_extract(COLUMNS('^(.*_district|ward)$'), '^[+-]?\d+$') AS INTEGER), -1)
            ::BIGINT AS "\0_number"
    FROM trimmed
), streets AS (
    SELECT * EXCLUDE (piece1, piece2),
        regexp_replace(COLUMNS('^piece.$'), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'),
        CASE WHEN year(COLUMNS('^.*_date$')) BETWEEN 2015 AND 2040
            THEN strftime(COLUMNS('^.*_date$'), '%Y%m%d')::BIGINT ELSE -1 END AS "\0_key",
        coalesce(strftime(epoch_ms(COLUMNS('^(open|sla_target|closed)_time$')), '%H%M%S')::BIGINT, -1)
            AS "\0_key"
    FROM parsed
)
SELECT case_enquiry_id, open_date,
    sla_target_date + to_milliseconds(coalesce(sla_target_time, 0)) AS sla_date,
    closed_date + to_milliseconds(coalesce(closed_time, 0)) AS close_date,
    open_date_key, open_time_key,
    sla_target_date_key AS sla_date_key, sla_target_time_key AS sla_time_key,
    closed_date_key AS close_date_key, closed_time_key AS close_time_key,
    closure_reason, case_status AS status, on_time,
    coalesce(nullif(source, ''), 'Not Available') AS source,
    coalesce(COLUMNS('^(case_title|subject|reason|type|department)$'), 'Not Available'),
    coalesce(queue, 'Not Available') AS queue,
    coalesce(splits AND piece2 <> '', false)::BIGINT AS is_intersection,
    coalesce(nullif(if(splits, piece1, location_street_name), ''), 'UNKNOWN') AS street_name1,
    if(splits, nullif(piece2, ''), NULL) AS street_name2,
    coalesce(neighborhood, 'Not Available') AS neighborhood,
    'Port Avenmere' AS city,
    'ZZ' AS state,
    nullif(location_zipcode, '') AS zipcode,
    try_cast(COLUMNS('^.*itude$')::VARCHAR AS DECIMAL(36, 7))::DECIMAL(38, 9),
    neighborhood_services_district_number AS neighborhood_services_district,
    if(police_district <> 'UNKNOWN', police_district[:3], 'UNKNOWN') AS police_district,
    fire_district_number AS fire_district,
    if(pwd_district <> 'UNKNOWN', pwd_district[:3], 'UNKNOWN') AS pwd_district,
    city_council_district_number AS city_council_district,
    ward_number AS ward,
    coalesce(precinct, 'UNKNOWN') AS precinct
FROM streets

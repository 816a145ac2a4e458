-- The data lines of the extracts, split into their fields.
WITH split AS (
    SELECT *, [
        nullif(CASE WHEN x[1] = '"' THEN replace(x[2:-2], '""', '"') ELSE x END, '')
        FOR x IN regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1)
    ] AS f
    FROM {{data_lines}}
)
SELECT file_name, line_no, line,
    len(f) = 30 AND regexp_full_match(',' || line, '(,("([^"]|"")*"|[^",][^,]*|))*') AS is_whole,
    f[1] AS case_enquiry_id, f[2] AS open_dt, f[3] AS sla_target_dt, f[4] AS closed_dt,
    f[5] AS on_time, f[6] AS case_status, f[7] AS closure_reason, f[8] AS case_title,
    f[9] AS subject, f[10] AS reason, f[11] AS type, f[12] AS queue, f[13] AS department,
    f[14] AS unused_13, f[15] AS unused_14, f[16] AS location, f[17] AS fire_district,
    f[18] AS pwd_district, f[19] AS city_council_district, f[20] AS police_district,
    f[21] AS neighborhood, f[22] AS neighborhood_services_district, f[23] AS ward,
    f[24] AS precinct, f[25] AS location_street_name, f[26] AS location_zipcode,
    f[27] AS latitude, f[28] AS longitude, f[29] AS unused_28, f[30] AS source
FROM split

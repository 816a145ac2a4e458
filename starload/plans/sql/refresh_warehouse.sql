-- A new member shows its own attributes, and a stored one those of the least row with its key.
WITH staged AS (
    FROM {{typed_silver}} ANTI JOIN fact_request USING (case_enquiry_id)
), keyed AS (
    SELECT row_number() OVER () AS n, * FROM {{rows_with_stored_keys}}
), sources AS (
    SELECT n, d.source FROM keyed JOIN {{source_by_key}} d USING (source_key)
    UNION ALL
    SELECT n, source FROM keyed WHERE source_key IS NULL
), classifications AS (
    SELECT n, d.* EXCLUDE (request_dtl_key)
    FROM keyed JOIN {{request_dtl_by_key}} d USING (request_dtl_key)
    UNION ALL
    SELECT n, case_title, subject, reason, type, department, queue
    FROM keyed WHERE request_dtl_key IS NULL
), locations AS (
    SELECT n, d.* EXCLUDE (location_key, is_usable)
    FROM keyed JOIN {{location_by_key}} d USING (location_key)
    UNION ALL
    SELECT n, is_intersection, street_name1, street_name2, neighborhood, city, state, zipcode,
        latitude, longitude
    FROM keyed WHERE location_key IS NULL
), districts AS (
    SELECT n, d.* EXCLUDE (location_dtl_key)
    FROM keyed JOIN {{location_dtl_by_key}} d USING (location_dtl_key)
    UNION ALL
    SELECT n, COLUMNS('_district$'), ward, precinct FROM keyed WHERE location_dtl_key IS NULL
), facts AS (
    SELECT n, case_enquiry_id, COLUMNS('_date$'), COLUMNS('_(date|time)_key$'),
        closure_reason, status, on_time
    FROM keyed
)
SELECT * EXCLUDE (n)
FROM facts
JOIN sources USING (n)
JOIN classifications USING (n)
JOIN locations USING (n)
JOIN districts USING (n)

WITH staged AS (
    -- The note is not needed here, so its column carries the staging time through.
    SELECT * REPLACE (epoch_ms(db_created_datetime) AS closure_reason) FROM {{typed_silver}}
), locations AS (
    SELECT street_name1, neighborhood, zipcode, latitude, longitude,
        min(location_key) AS key, count(DISTINCT [street_name2]) AS matches
    FROM dim_location
    GROUP BY ALL
), classifications AS (
    SELECT case_title, subject, reason, type, queue,
        min(request_dtl_key) AS key, count(DISTINCT department) AS matches
    FROM dim_request_dtl
    GROUP BY ALL
)
SELECT case_enquiry_id, closure_reason AS db_created_datetime,
    CASE coalesce(l.matches, 0) WHEN 0 THEN -1 WHEN 1 THEN l.key END AS location_key,
    coalesce(l.matches, 0) AS location_matches,
    CASE coalesce(c.matches, 0) WHEN 0 THEN -1 WHEN 1 THEN c.key END AS request_dtl_key,
    coalesce(c.matches, 0) AS request_dtl_matches
FROM {{formed_rows}} r
LEFT JOIN classifications c USING (case_title, subject, reason, type, queue)
LEFT JOIN locations l
    ON (l.street_name1, l.neighborhood, l.zipcode, l.latitude, l.longitude)
    IS NOT DISTINCT FROM (r.street_name1, r.neighborhood, r.zipcode, r.latitude, r.longitude)

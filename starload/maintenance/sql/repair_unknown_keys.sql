WITH staged AS {{last_versions}}, repaired AS (
    SELECT f.request_id, case_enquiry_id, f AS old,
        if(f.request_dtl_key <> -1 AND f.request_dtl_key IN (SELECT request_dtl_key FROM dim_request_dtl),
            f.request_dtl_key, r.request_dtl_key) AS request_dtl_key,
        if(f.source_key <> -1 AND f.source_key IN (SELECT source_key FROM dim_source),
            f.source_key, r.source_key) AS source_key,
        if(f.location_key <> -1 AND f.location_key IN (SELECT location_key FROM dim_location),
            f.location_key, r.location_key) AS location_key,
        if(f.location_dtl_key <> -1 AND f.location_dtl_key IN (SELECT location_dtl_key FROM dim_location_dtl),
            f.location_dtl_key, r.location_dtl_key) AS location_dtl_key
    FROM fact_request f JOIN {{resolved_facts}} r USING (case_enquiry_id)
)
SELECT * EXCLUDE (old),
    (request_dtl_key <> old.request_dtl_key)::BIGINT + (source_key <> old.source_key)::BIGINT
    + (location_key <> old.location_key)::BIGINT + (location_dtl_key <> old.location_dtl_key)::BIGINT
    AS keys_changed
FROM repaired
WHERE keys_changed > 0

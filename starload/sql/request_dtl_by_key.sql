SELECT DISTINCT ON (request_dtl_key) * FROM dim_request_dtl ORDER BY ALL NULLS FIRST

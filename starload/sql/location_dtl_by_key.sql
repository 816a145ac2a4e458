SELECT DISTINCT ON (location_dtl_key) * FROM dim_location_dtl ORDER BY ALL NULLS FIRST

SELECT DISTINCT ON (source_key) * FROM dim_source ORDER BY ALL NULLS FIRST

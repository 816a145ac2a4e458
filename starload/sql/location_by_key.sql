SELECT DISTINCT ON (location_key) *,
    abs(latitude) <= 90 AND abs(longitude) <= 180 AND (latitude <> 0 OR longitude <> 0) AS is_usable
FROM dim_location
ORDER BY ALL NULLS FIRST

WITH stored AS (
    SELECT 'dim_source' AS dimension, source_key AS key, [source] AS member, NULL AS rest
    FROM dim_source
    UNION ALL
    SELECT 'dim_request_dtl', request_dtl_key, [case_title, subject, reason, type, department, queue], NULL
    FROM dim_request_dtl
    UNION ALL
    SELECT 'dim_location', location_key,
        [street_name1, street_name2, neighborhood, zipcode, latitude::TEXT, longitude::TEXT],
        [is_intersection::TEXT, city, state]
    FROM dim_location
    UNION ALL
    SELECT 'dim_location_dtl', location_dtl_key, [
        neighborhood_services_district::TEXT, police_district, fire_district::TEXT, pwd_district,
        city_council_district::TEXT, ward::TEXT, precinct
    ], NULL
    FROM dim_location_dtl
), compared AS (
    SELECT *,
        count(DISTINCT member) OVER (PARTITION BY dimension, key) AS members_of_key,
        count(DISTINCT key) OVER (PARTITION BY dimension, member) AS keys_of_member
    FROM stored
)
SELECT dimension,
    count(*) AS row_count,
    row_count - count(DISTINCT (key, member, rest)) AS repeated_rows,
    count(DISTINCT key) AS distinct_keys,
    count(DISTINCT member) AS distinct_members,
    count(DISTINCT key) FILTER (members_of_key > 1) AS shared_keys,
    count(DISTINCT member) FILTER (keys_of_member > 1) AS split_members,
    count(*) FILTER (key = -1) AS unknown_rows,
    repeated_rows = 0 AND shared_keys = 0 AND split_members = 0 AND unknown_rows = 1 AS sound
FROM compared
GROUP BY dimension

WITH members AS (
    SELECT COLUMNS('_district$'), ward, precinct, NULL AS fixed FROM {{formed_silver}}
    UNION
    SELECT -1, 'UNKNOWN', -1, 'UNKNOWN', -1, -1, 'UNKNOWN', -1
), matched AS (
    SELECT members.* EXCLUDE (fixed),
        min(location_dtl_key) AS stored_key, coalesce(min(location_dtl_key), min(fixed)) AS given
    FROM members NATURAL LEFT JOIN dim_location_dtl
    GROUP BY ALL
)
SELECT coalesce(
    given,
    (SELECT greatest(max(location_dtl_key), 0) FROM dim_location_dtl) + row_number() OVER (
        PARTITION BY given
        ORDER BY neighborhood_services_district, police_district, fire_district, pwd_district,
            city_council_district, ward, precinct
    )
) AS location_dtl_key, * EXCLUDE (given)
FROM matched

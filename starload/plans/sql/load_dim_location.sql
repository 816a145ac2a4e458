WITH members AS (
    SELECT is_intersection, street_name1, street_name2, neighborhood, city, state, zipcode,
        latitude, longitude, NULL AS fixed
    FROM {{formed_silver}}
    UNION
    SELECT 0, 'UNKNOWN', NULL, 'Not Available', 'Port Avenmere', 'ZZ', NULL, NULL, NULL, -1
), matched AS (
    SELECT m.* EXCLUDE (fixed),
        min(location_key) AS stored_key, coalesce(min(location_key), min(fixed)) AS given
    FROM members m
    LEFT JOIN dim_location d
        ON (d.street_name1, d.street_name2, d.neighborhood, d.zipcode, d.latitude, d.longitude)
        IS NOT DISTINCT FROM
        (m.street_name1, m.street_name2, m.neighborhood, m.zipcode, m.latitude, m.longitude)
    GROUP BY ALL
)
SELECT coalesce(
    given,
    (SELECT greatest(max(location_key), 0) FROM dim_location) + row_number() OVER (
        PARTITION BY given
        ORDER BY street_name1, street_name2 NULLS FIRST, neighborhood, zipcode NULLS FIRST,
            latitude NULLS FIRST, longitude NULLS FIRST
    )
) AS location_key, * EXCLUDE (given)
FROM matched

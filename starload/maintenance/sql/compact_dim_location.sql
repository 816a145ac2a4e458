-- Which member without a key of its own gets which new key is open.
WITH members AS (
    SELECT street_name1, street_name2, neighborhood, zipcode, latitude, longitude,
        min(owned_key) AS kept_key, count(is_stored) AS stored_rows, count(is_fact) AS facts
    FROM (
        SELECT *, true AS is_stored FROM dim_location
        UNION ALL BY NAME
        SELECT *, location_key AS owned_key FROM {{location_by_key}}
        UNION ALL BY NAME
        SELECT d.*, true AS is_fact FROM fact_request JOIN {{location_by_key}} d USING (location_key)
    )
    GROUP BY ALL
)
SELECT coalesce(
    kept_key,
    greatest((SELECT max(location_key) FROM dim_location), (SELECT max(location_key) FROM fact_request), 0)
        + row_number() OVER (PARTITION BY kept_key)
) AS location_key, *
FROM members

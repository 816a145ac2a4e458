-- Every member that a dimension lacks gets one new row. A row of nulls forms the unknown ones.
WITH staged AS (
    FROM {{typed_silver}}
    UNION ALL BY NAME
    SELECT NULL AS case_enquiry_id
), keyed AS (
    SELECT *, case_enquiry_id NOT IN (SELECT case_enquiry_id FROM fact_request) AS is_appended
    FROM {{rows_with_stored_keys}}
), needed (name, key, member, is_appended) AS (
    SELECT 'dim_source', source_key, source, is_appended FROM keyed
    UNION ALL
    SELECT 'dim_request_dtl', request_dtl_key,
        CAST((case_title, subject, reason, type, department, queue) AS VARCHAR), is_appended
    FROM keyed
    UNION ALL
    SELECT 'dim_location', location_key,
        CAST((street_name1, street_name2, neighborhood, zipcode, latitude, longitude) AS VARCHAR),
        is_appended
    FROM keyed
    UNION ALL
    SELECT 'dim_location_dtl', location_dtl_key,
        CAST(row(*COLUMNS('_district$'), ward, precinct) AS VARCHAR), is_appended
    FROM keyed
), stored (name, key) AS (
    SELECT 'dim_source', source_key FROM dim_source
    UNION ALL
    SELECT 'dim_request_dtl', request_dtl_key FROM dim_request_dtl
    UNION ALL
    SELECT 'dim_location', location_key FROM dim_location
    UNION ALL
    SELECT 'dim_location_dtl', location_dtl_key FROM dim_location_dtl
), gains AS (
    SELECT name, count(DISTINCT member) FILTER (key IS NULL) AS added,
        count(*) FILTER (key IS NULL AND is_appended IS NULL) AS added_as_unknown,
        count(DISTINCT key) FILTER (is_appended)
            + count(DISTINCT member) FILTER (is_appended AND key IS NULL) AS used_keys
    FROM needed
    GROUP BY name
), calendar AS (
    SELECT unnest([open_date_key, sla_date_key, close_date_key]) AS date_key,
        unnest([open_time_key, sla_time_key, close_time_key]) AS time_key
    FROM keyed
    WHERE is_appended
)
SELECT 'dimensions.' || name AS table_name, count(*) AS rows_before, count(*) + added AS rows_after,
    count(DISTINCT key) + added AS distinct_keys,
    max(key) + added - added_as_unknown AS largest_key, used_keys
FROM stored JOIN gains USING (name)
GROUP BY name, added, added_as_unknown, used_keys
UNION ALL
SELECT 'dimensions.dim_date', 0, 9497, 9497, 20401231, count(DISTINCT nullif(date_key, -1))
FROM calendar
UNION ALL
SELECT 'dimensions.dim_time', 0, 86400, 86400, 235959, count(DISTINCT nullif(time_key, -1))
FROM calendar
UNION ALL
SELECT 'fact.fact_request', count(*), count(*) + added, count(DISTINCT request_id) + added,
    max(request_id) + added, NULL
FROM fact_request, (SELECT count(*) AS added FROM keyed WHERE is_appended)
GROUP BY added

WITH sides AS (
    SELECT true AS is_known, case_title, subject, reason, type, queue, department, neighborhood,
        location_street_name, location_zipcode, source
    FROM {{last_versions}}
    UNION ALL
    SELECT false, case_title, subject, reason, type, queue, department, neighborhood,
        location_street_name, location_zipcode, source
    FROM {{stage_from_parquet}}
), counts AS (
    SELECT column_name, value,
        count(*) FILTER (is_known) AS known,
        count(*) FILTER (NOT is_known) AS incoming,
        (SELECT count(*) FROM sides WHERE is_known) AS all_known,
        (SELECT count(*) FROM sides WHERE NOT is_known) AS all_incoming
    FROM sides UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (is_known))))
    GROUP BY column_name, value
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY column_name
        ORDER BY abs(known * all_incoming - incoming * all_known) DESC, value NULLS FIRST
    ) = 1 AS is_top
    FROM counts
)
SELECT column_name,
    count(*) FILTER (known = 0) AS new_values,
    CAST(sum(if(known = 0, incoming, 0)) AS BIGINT) AS new_rows,
    count(*) FILTER (incoming = 0) AS absent_values,
    sum(abs(known / all_known - incoming / all_incoming)) / 2 AS distance,
    max(value) FILTER (is_top) AS top_value,
    max(known / all_known) FILTER (is_top) AS known_share,
    max(incoming / all_incoming) FILTER (is_top) AS incoming_share
FROM ranked
GROUP BY column_name

WITH sets AS (
    SELECT *, row(*COLUMNS(* EXCLUDE (
        db_created_datetime, db_modified_datetime, created_by, modified_by, process_id
    ))) AS content
    FROM silver_requests
)
SELECT * EXCLUDE (content), count(*) OVER (PARTITION BY content) AS copies
FROM sets
QUALIFY row_number() OVER (
    PARTITION BY content
    ORDER BY db_created_datetime, db_modified_datetime NULLS FIRST, created_by NULLS FIRST,
        modified_by NULLS FIRST, process_id
) = 1

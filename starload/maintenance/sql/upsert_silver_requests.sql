WITH stored AS {{last_versions}}, incoming AS (
    SELECT DISTINCT ON (case_enquiry_id) *
    FROM {{stage_from_parquet}}
    WHERE case_enquiry_id <> ''
    ORDER BY ALL DESC NULLS LAST
), same AS (
    SELECT * EXCLUDE (db_created_datetime, db_modified_datetime, created_by, modified_by, process_id)
    FROM stored
    INTERSECT
    SELECT * EXCLUDE (db_created_datetime, db_modified_datetime, created_by, modified_by, process_id)
    FROM incoming
)
SELECT *, 'insert' AS action FROM incoming ANTI JOIN stored USING (case_enquiry_id)
UNION ALL
SELECT *, 'keep' FROM stored ANTI JOIN incoming USING (case_enquiry_id)
UNION ALL
SELECT *, 'same' FROM stored SEMI JOIN same USING (case_enquiry_id)
UNION ALL
SELECT i.* REPLACE (
    s.db_created_datetime AS db_created_datetime, i.db_created_datetime AS db_modified_datetime,
    s.created_by AS created_by, 'system' AS modified_by, s.process_id AS process_id
), 'update'
FROM incoming i JOIN stored s USING (case_enquiry_id) ANTI JOIN same USING (case_enquiry_id)

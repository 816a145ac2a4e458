WITH latest AS (
    WITH staged AS {{last_versions}} FROM {{formed_rows}}
), inserted AS (
    WITH staged AS (FROM {{last_versions}} ANTI JOIN fact_request USING (case_enquiry_id))
    FROM {{resolved_facts}}
)
SELECT *, 'insert' AS action FROM inserted
UNION ALL
SELECT *, 'keep' FROM fact_request ANTI JOIN latest USING (case_enquiry_id)
UNION ALL
SELECT f.* REPLACE (
    l.sla_date AS sla_date, l.close_date AS close_date,
    l.sla_date_key AS sla_date_key, l.sla_time_key AS sla_time_key,
    l.close_date_key AS close_date_key, l.close_time_key AS close_time_key,
    l.closure_reason AS closure_reason, l.status AS status, l.on_time AS on_time
), if(
    (
        l.sla_date, l.close_date, l.sla_date_key, l.sla_time_key, l.close_date_key,
        l.close_time_key, l.closure_reason, l.status, l.on_time
    ) IS DISTINCT FROM (
        f.sla_date, f.close_date, f.sla_date_key, f.sla_time_key, f.close_date_key,
        f.close_time_key, f.closure_reason, f.status, f.on_time
    ),
    'update',
    'keep'
)
FROM fact_request f JOIN latest l USING (case_enquiry_id)

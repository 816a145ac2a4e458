SELECT * REPLACE (
    DATE '1970-01-01' + open_date AS open_date,
    DATE '1970-01-01' + sla_target_date AS sla_target_date,
    DATE '1970-01-01' + closed_date AS closed_date,
    epoch_ms(db_created_datetime) AS db_created_datetime,
    epoch_ms(db_modified_datetime) AS db_modified_datetime
)
FROM silver_requests

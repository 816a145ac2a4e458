-- The enclosing statement's typed `staged` rows with dates and instants as plain integers.
SELECT * REPLACE (
    (open_date - DATE '1970-01-01')::INTEGER AS open_date,
    (sla_target_date - DATE '1970-01-01')::INTEGER AS sla_target_date,
    (closed_date - DATE '1970-01-01')::INTEGER AS closed_date,
    epoch_ms(db_created_datetime) AS db_created_datetime,
    epoch_ms(db_modified_datetime) AS db_modified_datetime
)
FROM staged

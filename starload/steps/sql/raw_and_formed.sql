-- Formed silver rows. The note's column carries each row through as it was, to become `raw`.
WITH staged AS (SELECT * REPLACE (s AS closure_reason) FROM {{typed_silver}} s)
SELECT * RENAME (closure_reason AS raw) FROM {{formed_rows}}

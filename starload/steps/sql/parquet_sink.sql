WITH staged AS {{stage_from_parquet}}
FROM {{epoch_rows}}

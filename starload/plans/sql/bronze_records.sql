-- The Parquet extract in the shape of split lines.
SELECT NULL AS file_name, NULL AS line_no, NULL AS line, true AS is_whole, *
FROM {{drop_repeated_headers}}

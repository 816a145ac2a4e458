WITH records AS {{line_records}}
SELECT file_name, line_no, line, failure AS reason
FROM {{checked_records}}
WHERE failure IS NOT NULL

WITH records AS {{line_records}}
SELECT file_name,
    count(line_no) AS data_lines,
    count(failure) AS bad_lines,
    min(line_no) FILTER (failure IS NOT NULL) AS first_bad_line,
    bad_lines = 0 AS staged,
    CASE WHEN staged THEN data_lines ELSE 0 END AS rows_written
FROM (SELECT DISTINCT file_name FROM request_lines)
LEFT JOIN {{checked_records}} USING (file_name)
GROUP BY file_name

SELECT * EXCLUDE (file_name, line_no, line, is_whole) FROM {{line_records}} WHERE is_whole

WITH records AS {{line_records}}
FROM {{cleaned_records}}

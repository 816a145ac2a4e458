WITH records AS {{bronze_records}}
FROM {{cleaned_records}}

SELECT row_number() OVER (ORDER BY source) AS source_key, source FROM {{distinct_values}}
UNION ALL
SELECT -1, 'Not Available'

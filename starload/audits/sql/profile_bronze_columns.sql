WITH cells AS (
    SELECT column_name, regexp_replace(cell, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS value
    FROM bronze_requests UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), top AS (
    SELECT DISTINCT ON (column_name) column_name, value AS top_value, count(*) AS top_count
    FROM cells
    WHERE value <> ''
    GROUP BY column_name, value
    ORDER BY top_count DESC, top_value
)
SELECT column_name,
    count(*) AS row_count,
    count(*) FILTER (value IS NULL) AS null_values,
    count(*) FILTER (value = '') AS blank_values,
    count(DISTINCT nullif(value, '')) AS distinct_values,
    max(length(nullif(value, ''))) AS max_length,
    top_value,
    coalesce(top_count, 0) AS top_count
FROM cells LEFT JOIN top USING (column_name)
GROUP BY ALL

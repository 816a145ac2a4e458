WITH members AS (
    SELECT source FROM {{formed_silver}}
    UNION
    SELECT 'Not Available'
), matched AS (
    SELECT source, min(source_key) AS stored_key,
        coalesce(stored_key, CASE WHEN source = 'Not Available' THEN -1 END) AS given
    FROM members LEFT JOIN dim_source USING (source)
    GROUP BY source
)
SELECT coalesce(
    given,
    (SELECT greatest(max(source_key), 0) FROM dim_source)
        + row_number() OVER (PARTITION BY given ORDER BY source)
) AS source_key, * EXCLUDE (given)
FROM matched

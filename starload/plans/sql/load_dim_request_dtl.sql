WITH unknown AS (
    SELECT 'Not Available' AS case_title, 'Not Available' AS subject, 'Not Available' AS reason,
        'Not Available' AS type, 'Not Available' AS department, 'Not Available' AS queue
), members AS (
    SELECT case_title, subject, reason, type, department, queue, NULL AS fixed FROM {{formed_silver}}
    UNION
    SELECT *, -1 FROM unknown
), matched AS (
    SELECT case_title, subject, reason, type, department, queue,
        min(request_dtl_key) AS stored_key, coalesce(min(request_dtl_key), min(fixed)) AS given
    FROM members NATURAL LEFT JOIN dim_request_dtl
    GROUP BY ALL
)
SELECT coalesce(
    given,
    (SELECT greatest(max(request_dtl_key), 0) FROM dim_request_dtl) + row_number() OVER (
        PARTITION BY given ORDER BY case_title, subject, reason, type, department, queue
    )
) AS request_dtl_key, * EXCLUDE (given)
FROM matched

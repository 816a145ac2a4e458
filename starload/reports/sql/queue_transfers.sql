WITH stays AS (
    FROM {{numbered_versions}}
    WHERE queue IS NOT NULL
    QUALIFY queue IS DISTINCT FROM lag(queue) OVER (PARTITION BY case_enquiry_id ORDER BY version_no)
), moves AS (
    SELECT case_enquiry_id, lag(queue) OVER w AS from_queue, queue AS to_queue,
        epoch_ms(db_created_datetime) - lag(epoch_ms(db_created_datetime)) OVER w AS waited
    FROM stays
    WINDOW w AS (PARTITION BY case_enquiry_id ORDER BY version_no)
)
SELECT from_queue, to_queue,
    count(*) AS transfers,
    count(DISTINCT case_enquiry_id) AS cases,
    avg(waited) / 3600000 AS mean_wait_hours
FROM moves
WHERE from_queue IS NOT NULL
GROUP BY ALL

WITH notes AS (
    SELECT department, closure_reason,
        regexp_extract(closure_reason, '^[\x00-\x20]*([A-Za-z][A-Za-z ]*?)[\x00-\x20]*:', 1) AS heading
    FROM {{described_facts}}
    WHERE status = 'CLOSED'
)
SELECT department,
    CASE
        WHEN heading <> '' THEN upper(heading)
        WHEN regexp_matches(closure_reason, '[^\x00-\x20]') THEN 'Other'
        ELSE 'Not Available'
    END AS outcome,
    count(*) AS requests,
    requests / sum(requests) OVER (PARTITION BY department) AS share
FROM notes
GROUP BY department, outcome

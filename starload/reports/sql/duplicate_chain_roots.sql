WITH RECURSIVE links AS (
    SELECT case_enquiry_id,
        min(regexp_extract(closure_reason, '^Duplicate: see case ([0-9]+)', 1)) AS duplicate_of
    FROM fact_request
    WHERE case_enquiry_id <> '' AND regexp_matches(closure_reason, '^Duplicate: see case [0-9]')
    GROUP BY ALL
), walks AS (
    SELECT case_enquiry_id, duplicate_of AS reached, [case_enquiry_id] AS passed FROM links
    UNION ALL
    SELECT w.case_enquiry_id, l.duplicate_of, list_append(passed, reached)
    FROM walks w JOIN links l ON l.case_enquiry_id = w.reached
    WHERE NOT list_contains(passed, reached)
), ends AS (
    FROM walks WHERE reached NOT IN (SELECT case_enquiry_id FROM links)
)
SELECT links.*, reached AS root_case, len(passed) AS hops, CASE
    WHEN reached IS NULL THEN 'circular'
    WHEN reached IN (SELECT case_enquiry_id FROM fact_request) THEN 'found'
    ELSE 'missing'
END AS state
FROM links LEFT JOIN ends USING (case_enquiry_id)

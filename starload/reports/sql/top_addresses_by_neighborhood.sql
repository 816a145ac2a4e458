WITH addresses AS (
    SELECT neighborhood,
        if(street_name2 < street_name1, street_name2, street_name1) AS street_a,
        if(street_name2 < street_name1, street_name1, street_name2) AS street_b,
        count(DISTINCT nullif(case_enquiry_id, '')) AS cases,
        count(*) AS requests,
        max(open_date) AS last_opened
    FROM {{described_facts}}
    WHERE street_name1 <> 'UNKNOWN'
    GROUP BY ALL
)
SELECT neighborhood,
    row_number() OVER (PARTITION BY neighborhood ORDER BY cases DESC, street_a, street_b NULLS FIRST)
        AS position,
    * EXCLUDE (neighborhood)
FROM addresses
QUALIFY position <= 10

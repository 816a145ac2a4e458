WITH counts AS (SELECT neighborhood, type, count(*) AS requests FROM {{described_facts}} GROUP BY ALL)
SELECT neighborhood,
    row_number() OVER (PARTITION BY neighborhood ORDER BY requests DESC, type) AS position,
    type, requests,
    requests / sum(requests) OVER (PARTITION BY neighborhood) AS share,
    share / (sum(requests) OVER (PARTITION BY type) / sum(requests) OVER ()) AS lift
FROM counts
QUALIFY position <= 5

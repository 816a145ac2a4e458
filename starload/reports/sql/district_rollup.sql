SELECT 3 - grouping(city_council_district) - grouping(ward) - grouping(precinct) AS level,
    city_council_district, ward, precinct,
    count(*) AS requests,
    count(*) FILTER (status = 'OPEN') AS open_requests,
    count(*) FILTER (on_time = 'OVERDUE') AS overdue_requests,
    overdue_requests / requests AS overdue_share
FROM {{described_facts}}
GROUP BY ROLLUP (city_council_district, ward, precinct)

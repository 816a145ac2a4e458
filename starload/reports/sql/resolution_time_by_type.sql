SELECT type,
    count(*) AS closed_requests,
    avg(hours) AS mean_hours,
    quantile_cont(hours, 0.5) AS median_hours,
    quantile_cont(hours, 0.9) AS p90_hours,
    max(hours) AS max_hours
FROM {{closed_facts}}
GROUP BY type

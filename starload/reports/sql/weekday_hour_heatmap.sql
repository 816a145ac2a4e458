WITH facts AS (
    SELECT source,
        isodow(try_strptime(open_date_key::TEXT, '%Y%m%d')) AS weekday,
        open_time_key // 10000 AS hour
    FROM {{described_facts}}
    WHERE open_date_key <> -1 AND open_time_key <> -1
), grid AS (
    FROM (SELECT DISTINCT source FROM facts), range(1, 8) days (weekday), range(24) hours (hour)
)
SELECT source, weekday, hour,
    count(facts.hour) AS requests,
    requests / sum(requests) OVER (PARTITION BY source) AS share
FROM grid LEFT JOIN facts USING (source, weekday, hour)
GROUP BY source, weekday, hour

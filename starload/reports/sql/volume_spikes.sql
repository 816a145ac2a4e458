WITH counts AS (
    SELECT type, open_date AS day, count(*) AS requests
    FROM {{described_facts}}
    WHERE year(open_date) BETWEEN 2015 AND 2040
    GROUP BY ALL
), compared AS (
    SELECT c.*, coalesce(b.requests, 0) AS earlier
    FROM counts c
    CROSS JOIN range(1, 29) back (days)
    LEFT JOIN counts b ON b.type = c.type AND b.day = c.day - days::INTEGER
    WHERE c.day >= (SELECT min(day) + 28 FROM counts)
)
SELECT type, day, requests, avg(earlier) AS usual, stddev_pop(earlier) AS spread,
    requests >= 5 AND 28 * requests > sum(earlier)
        AND (28 * requests - sum(earlier)) * (28 * requests - sum(earlier))
            > 9 * (28 * sum(earlier * earlier) - sum(earlier) * sum(earlier)) AS is_spike
FROM compared
GROUP BY type, day, requests

WITH facts AS (
    SELECT department, open_date,
        if(close_date IS NULL, DATE 'infinity', greatest(open_date, close_date::DATE)) AS ends
    FROM {{described_facts}}
    WHERE year(open_date) BETWEEN 2015 AND 2040
), days AS (
    SELECT unnest(generate_series(min(open_date), max(open_date), INTERVAL 1 DAY))::DATE AS day
    FROM facts
)
SELECT department, day,
    count(*) FILTER (open_date = day) AS opened,
    count(*) FILTER (ends = day) AS closed,
    count(*) FILTER (open_date <= day AND ends > day) AS backlog
FROM facts, days
GROUP BY ALL

WITH items AS (
    SELECT DISTINCT [location_key, year(open_date), month(open_date)] AS basket, type
    FROM {{located_problems}}
), pairs AS (
    SELECT a.type AS type_a, b.type AS type_b, count(*) AS baskets
    FROM items a JOIN items b ON a.basket = b.basket AND a.type <> b.type
    GROUP BY ALL
), support AS (
    SELECT type, count(*) AS n FROM items GROUP BY type
)
SELECT pairs.*,
    baskets / a.n AS confidence,
    confidence / (b.n / (SELECT count(DISTINCT basket) FROM items)) AS lift
FROM pairs JOIN support a ON a.type = type_a JOIN support b ON b.type = type_b
WHERE baskets >= 2

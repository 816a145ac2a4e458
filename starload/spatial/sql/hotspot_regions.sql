WITH RECURSIVE cells AS (
    SELECT floor((latitude * 1000000000)::BIGINT / 1000000)::BIGINT AS cell_y,
        floor((longitude * 1000000000)::BIGINT / 1000000)::BIGINT AS cell_x,
        count(*) AS requests
    FROM {{described_facts}}
    WHERE is_usable
    GROUP BY ALL
), dense AS (
    FROM cells QUALIFY requests * count(*) OVER () >= sum(requests) OVER ()
), reach AS (
    SELECT *, cell_y AS y, cell_x AS x, requests AS n FROM dense
    UNION
    SELECT r.cell_y, r.cell_x, r.requests, d.*
    FROM reach r JOIN dense d ON d.cell_y BETWEEN y - 1 AND y + 1 AND d.cell_x BETWEEN x - 1 AND x + 1
)
SELECT cell_y, cell_x, requests,
    min([y, x])[1] AS region_y,
    min([y, x])[2] AS region_x,
    count(*) AS region_cells,
    sum(n)::BIGINT AS region_requests
FROM reach
GROUP BY cell_y, cell_x, requests

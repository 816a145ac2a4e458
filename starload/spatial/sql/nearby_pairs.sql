-- Every pair of reports of one type within 24 hours and 50 metres, each also paired with itself.
WITH reports AS (
    SELECT row_number() OVER () AS n, request_id, case_enquiry_id, type, opened,
        radians(latitude::DOUBLE) AS y, radians(longitude::DOUBLE) AS x
    FROM {{described_facts}}
    WHERE opened IS NOT NULL AND type <> 'Not Available' AND is_usable
)
SELECT a.*, b.n AS other_n, b.opened AS other_opened
FROM reports a JOIN reports b USING (type)
WHERE abs(date_diff('second', a.opened, b.opened)) <= 86400
    AND 2 * 6371000 * asin(least(1, sqrt(
        sin((a.y - b.y) / 2) ** 2 + cos(a.y) * cos(b.y) * sin((a.x - b.x) / 2) ** 2
    ))) <= 50

WITH facts AS {{located_problems}}, followed AS (
    SELECT request_id, case_enquiry_id, location_key, type, close_date, (
        SELECT min(opened) FROM facts n
        WHERE n.location_key = f.location_key AND n.type = f.type AND n.opened > f.close_date
    ) AS next_opened
    FROM facts f
    WHERE close_date >= opened
)
SELECT *, coalesce(next_opened <= close_date + INTERVAL 30 DAY, false) AS recurred FROM followed

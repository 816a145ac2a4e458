SELECT request_id, case_enquiry_id, opened, close_date,
    date_diff('second', opened, close_date) AS elapsed_seconds,
    coalesce(list_sum([
        greatest(0, date_diff(
            'second', greatest(opened, day + INTERVAL 8 HOUR), least(close_date, day + INTERVAL 17 HOUR)
        ))
        FOR day IN generate_series(opened::DATE, close_date::DATE, INTERVAL 1 DAY)
        IF isodow(day) <= 5
    ]), 0)::BIGINT AS working_seconds
FROM {{closed_facts}}

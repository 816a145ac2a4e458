SELECT request_id, case_enquiry_id, type, opened,
    count(*) AS earlier_reports,
    min(other_opened) AS first_reported
FROM {{nearby_pairs}}
WHERE other_opened < opened
GROUP BY n, request_id, case_enquiry_id, type, opened

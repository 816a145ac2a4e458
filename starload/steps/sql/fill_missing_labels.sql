SELECT case_enquiry_id, raw.case_title AS raw_case_title, raw.subject AS raw_subject,
    raw.reason AS raw_reason, raw.type AS raw_type, raw.department AS raw_department,
    raw.queue AS raw_queue, case_title, subject, reason, type, department, queue
FROM {{raw_and_formed}}

SELECT *
FROM request_lines
WHERE line_no <> 1
    AND NOT regexp_full_match(line, '[\x00-\x20]*')
    AND lower(split_part(line, ',', 1)) NOT IN ('case_enquiry_id', '"case_enquiry_id"')

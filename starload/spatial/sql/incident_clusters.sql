WITH RECURSIVE links AS MATERIALIZED {{nearby_pairs}}, reach AS (
    SELECT n, other_n FROM links
    UNION
    SELECT r.n, l.other_n FROM reach r JOIN links l ON l.n = r.other_n
)
SELECT type,
    min(opened) AS first_opened,
    max(opened) AS last_opened,
    min(request_id) AS min_request_id,
    count(*) AS reports
FROM (FROM links WHERE n = other_n)
JOIN (SELECT n, min(other_n) AS incident FROM reach GROUP BY n) USING (n)
GROUP BY type, incident
HAVING reports > 1

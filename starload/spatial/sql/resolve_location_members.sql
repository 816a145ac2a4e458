WITH RECURSIVE members AS (
    SELECT location_key,
        CASE WHEN is_usable THEN [latitude, longitude] END AS point,
        CASE WHEN street_name1 <> 'UNKNOWN' THEN zipcode END AS zipcode,
        list_sort([street_name1, street_name2]) AS streets
    FROM {{location_by_key}}
), links AS (
    SELECT a.location_key AS a, b.location_key AS b FROM members a JOIN members b USING (point)
    UNION
    SELECT a.location_key, b.location_key
    FROM members a JOIN members b ON a.zipcode = b.zipcode AND a.streets IS NOT DISTINCT FROM b.streets
), reach AS (
    SELECT location_key, location_key AS reached FROM members
    UNION
    SELECT location_key, b FROM reach JOIN links ON a = reached
)
SELECT location_key, min(reached) AS place_key, count(*) AS place_size FROM reach GROUP BY ALL

WITH staged AS (SELECT * EXCLUDE (version_no) FROM {{numbered_versions}} WHERE version_no = versions)
FROM {{epoch_rows}}

SELECT * EXCLUDE (version_no, versions) FROM {{numbered_versions}} WHERE version_no = versions

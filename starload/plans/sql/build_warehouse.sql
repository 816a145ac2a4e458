WITH staged AS {{stage_requests}}
FROM {{formed_rows}}

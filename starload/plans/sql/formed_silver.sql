WITH staged AS {{typed_silver}}
FROM {{formed_rows}}

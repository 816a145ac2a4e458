FROM {{formed_silver}}

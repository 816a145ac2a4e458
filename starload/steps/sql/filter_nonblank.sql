SELECT source FROM {{formed_silver}} WHERE source <> 'Not Available'

SELECT *, strftime(epoch_ms(COLUMNS('^(open|sla_target|closed)_time$')), '%H:%M:%S') AS "\1_clock"
FROM {{typed_silver}}

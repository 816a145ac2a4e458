SELECT line FROM {{data_lines}}

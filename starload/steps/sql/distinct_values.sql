SELECT DISTINCT source FROM {{filter_nonblank}}

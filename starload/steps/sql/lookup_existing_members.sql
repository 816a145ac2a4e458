SELECT * EXCLUDE (request_dtl_key) FROM {{load_dim_request_dtl}}

SELECT *, year(DATE '1970-01-01' + open_date) AS open_year FROM silver_requests

SELECT *, year(open_date) AS open_year FROM fact_request

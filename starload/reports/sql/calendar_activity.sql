SELECT strftime(moment, '%Y%m%d')::BIGINT AS date_key,
    moment::DATE AS date, year(moment) AS year, month(moment) AS month, day(moment) AS day,
    (SELECT count(*) FROM fact_request WHERE open_date_key = date_key) AS opened,
    (SELECT count(*) FROM fact_request WHERE sla_date_key = date_key) AS due,
    (SELECT count(*) FROM fact_request WHERE close_date_key = date_key) AS closed
FROM range(DATE '2015-01-01', DATE '2041-01-01', INTERVAL 1 DAY) days (moment)

SELECT ts, year(ts)::INT AS year, month(ts)::INT AS month, day(ts)::INT AS day, strftime(ts, '%H:%M:%S') AS time,
       ts::DATE AS date
FROM (SELECT DISTINCT order_ts AS ts FROM order_versions)

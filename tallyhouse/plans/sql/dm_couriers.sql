SELECT courier_id, courier_name, date_trunc('second', fetched_at) AS active_from, TIMESTAMP '2099-12-31' AS active_to
FROM current_couriers

SELECT delivery_id AS delivery_key, courier_id, order_id AS order_key, delivery_ts, address,
       rate::DECIMAL(14, 2) AS rate, sum, tip_sum
FROM loaded_deliveries

SELECT order_key, order_key IN (SELECT order_key FROM loaded_orders) AS is_loaded FROM current_orders

SELECT order_key, order_status, order_ts, restaurant_id, user_id FROM loaded_orders

SELECT relation, missing_key, count(*) AS child_count
FROM (
    SELECT 'order_user' AS relation, user_id AS missing_key FROM current_orders ANTI JOIN current_users USING (user_id)
    UNION ALL SELECT 'order_restaurant', restaurant_id FROM current_orders
        ANTI JOIN current_restaurants USING (restaurant_id)
    UNION ALL SELECT 'payment_order', order_key FROM payments ANTI JOIN current_orders USING (order_key)
    UNION ALL SELECT 'payment_product', product_id FROM payment_lines ANTI JOIN current_products USING (product_id)
    UNION ALL SELECT 'payment_account', account_id::VARCHAR FROM payments ANTI JOIN bonus_users ON id = account_id
    UNION ALL SELECT 'delivery_courier', courier_id FROM current_deliveries
        ANTI JOIN current_couriers USING (courier_id)
    UNION ALL SELECT 'delivery_order', order_id FROM current_deliveries ANTI JOIN current_orders ON order_key = order_id
    UNION ALL SELECT 'account_user', order_user_id
              FROM (SELECT DISTINCT * FROM bonus_users) ANTI JOIN current_users ON user_id = order_user_id
)
GROUP BY ALL

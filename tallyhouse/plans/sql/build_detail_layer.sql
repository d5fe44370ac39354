-- Each count is the difference between the sizes of two nested sets.
WITH sizes AS (
    SELECT (SELECT count(*) FROM user_rows) - (SELECT count(*) FROM user_versions) AS bad_users,
           (SELECT count(*) FROM restaurant_rows) - (SELECT count(*) FROM restaurant_versions) AS bad_restaurants,
           (SELECT count(*) FROM menu_rows JOIN restaurant_versions USING (arrival_id)) - (SELECT count(*)
               FROM listings) AS bad_items,
           (SELECT count(*) FROM order_rows) - (SELECT count(*) FROM order_versions) AS bad_orders,
           (SELECT count(*) FROM courier_rows) - (SELECT count(*) FROM courier_versions) AS bad_couriers,
           (SELECT count(*) FROM delivery_rows) - (SELECT count(*) FROM delivery_versions) AS bad_deliveries,
           (SELECT count(*) FROM payment_rows) - (SELECT count(*) FROM payments) AS bad_payments,
           (SELECT count(*) FROM current_orders) - (SELECT count(*) FROM loaded_orders) AS waiting_orders,
           (SELECT count(*) FROM current_deliveries) - (SELECT count(*) FROM loaded_deliveries) AS waiting_deliveries,
           (SELECT count(*) FROM {{resolve_all_or_none}}) AS waiting_payments
)
SELECT 'dm_users' AS table_name, (SELECT count(*) FROM current_users) AS loaded_rows, 0 AS pending,
       bad_users AS rejected FROM sizes
UNION ALL SELECT 'dm_restaurants', (SELECT count(*) FROM current_restaurants), 0, bad_restaurants FROM sizes
UNION ALL SELECT 'dm_products', (SELECT count(*) FROM current_products), 0, bad_items FROM sizes
UNION ALL SELECT 'dm_timestamps', (SELECT count(DISTINCT order_ts) FROM order_versions), 0, bad_orders FROM sizes
UNION ALL SELECT 'dm_orders', (SELECT count(*) FROM loaded_orders), waiting_orders, bad_orders FROM sizes
UNION ALL SELECT 'dm_couriers', (SELECT count(*) FROM current_couriers), 0, bad_couriers FROM sizes
UNION ALL SELECT 'dm_deliveries', (SELECT count(*) FROM loaded_deliveries), waiting_deliveries, bad_deliveries
    FROM sizes
UNION ALL SELECT 'fct_product_sales', (SELECT count(*) FROM sale_lines), waiting_payments, bad_payments FROM sizes

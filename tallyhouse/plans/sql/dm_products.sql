SELECT product_id, restaurant_id, product_name, product_price,
       date_trunc('second', update_ts) AS active_from, TIMESTAMP '2099-12-31' AS active_to
FROM current_products

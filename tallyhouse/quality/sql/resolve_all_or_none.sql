SELECT event_id, order_key AS order_id,
       if(order_key IN (SELECT order_key FROM loaded_orders), 'product', 'order') AS reason,
       line_count::INT AS line_count, coalesce(unknown_lines, 0)::INT AS unknown_lines, first_unknown_product,
       cost::DECIMAL(20, 2) AS held_sum
FROM payments
LEFT JOIN (
    SELECT event_id, count(*) AS unknown_lines, arg_min(product_id, line_no) AS first_unknown_product
    FROM payment_lines ANTI JOIN current_products USING (product_id) GROUP BY event_id
) USING (event_id)
WHERE first_unknown_product IS NOT NULL OR order_key NOT IN (SELECT order_key FROM loaded_orders)

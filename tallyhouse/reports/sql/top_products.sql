SELECT sold.restaurant_id, month_start,
       (row_number() OVER (PARTITION BY sold.restaurant_id, month_start ORDER BY revenue DESC, product_id))::INT
           AS place,
       product_id, product_name, units, revenue,
       (sum(revenue) OVER (PARTITION BY sold.restaurant_id, month_start))::DECIMAL(20, 2) AS month_revenue
FROM (
    SELECT restaurant_id, date_trunc('month', order_ts)::DATE AS month_start, product_id,
           sum(quantity)::BIGINT AS units, sum(product_cost)::DECIMAL(20, 2) AS revenue
    FROM sale_lines WHERE order_status = 'CLOSED' GROUP BY ALL
) AS sold
JOIN current_products USING (product_id)
QUALIFY place <= 5

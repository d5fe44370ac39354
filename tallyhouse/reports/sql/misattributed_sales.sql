SELECT sold.restaurant_id, product_id, current_products.restaurant_id AS listed_by,
       count(*) AS line_count, sum(product_cost)::DECIMAL(20, 2) AS total_sum
FROM (SELECT * FROM sale_lines ANTI JOIN listings USING (restaurant_id, product_id)) AS sold
JOIN current_products USING (product_id)
WHERE order_status = 'CLOSED'
GROUP BY ALL

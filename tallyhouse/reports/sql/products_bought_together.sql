WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY restaurant_id, product_id) AS own_orders,
           count(DISTINCT order_key) OVER (PARTITION BY restaurant_id) AS baskets
    FROM (SELECT DISTINCT restaurant_id, order_key, product_id FROM sale_lines WHERE order_status = 'CLOSED')
)
SELECT restaurant_id, a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_orders,
       a.own_orders AS a_orders, b.own_orders AS b_orders, a.baskets AS all_orders,
       pair_orders * all_orders / (a_orders * b_orders) AS lift
FROM items AS a JOIN items AS b USING (restaurant_id, order_key)
WHERE a.product_id < b.product_id
GROUP BY restaurant_id, product_a, product_b, a_orders, b_orders, all_orders
HAVING pair_orders >= 2

SELECT event_id, min(event_id) OVER (PARTITION BY order_key, lines) AS original_event_id, order_key AS order_id,
       duplicated_sum
FROM (
    SELECT event_id, order_key, list_sort(list((product_id, quantity, product_cost))) AS lines,
           sum(product_cost)::DECIMAL(20, 2) AS duplicated_sum
    FROM payment_lines GROUP BY ALL
)
QUALIFY event_id > original_event_id

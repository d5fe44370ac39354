SELECT order_key, coalesce(times_paid, 0) AS payment_count, coalesce(paid, 0)::DECIMAL(20, 2) AS paid_sum,
       coalesce(times_delivered, 0) AS delivery_count, coalesce(delivered, 0)::DECIMAL(20, 2) AS delivered_sum,
       CASE WHEN paid IS NULL AND delivered IS NULL THEN 'neither' WHEN paid IS NULL THEN 'no_payment'
            WHEN delivered IS NULL THEN 'no_delivery' WHEN paid != delivered THEN 'amount_differs'
                ELSE 'matched' END AS verdict
FROM current_orders
LEFT JOIN (SELECT order_key, count(*) AS times_paid, sum(cost) AS paid FROM payments GROUP BY ALL) USING (order_key)
LEFT JOIN (
    SELECT order_id AS order_key, count(*) AS times_delivered, sum(sum) AS delivered FROM current_deliveries
    GROUP BY ALL
) USING (order_key)
WHERE order_status = 'CLOSED'

SELECT date_trunc('month', order_ts)::DATE AS month_start, order_status, count(*) AS order_count,
       coalesce(sum(paid), 0)::DECIMAL(20, 2) AS unsettled_sales,
       coalesce(sum(deliveries), 0)::BIGINT AS delivery_count,
       round(coalesce(sum(earned), 0), 2)::DECIMAL(20, 2) AS courier_payouts
FROM loaded_orders
LEFT JOIN (SELECT order_key, sum(product_cost) AS paid FROM sale_lines GROUP BY ALL) USING (order_key)
LEFT JOIN (
    SELECT order_id AS order_key, count(*) AS deliveries, sum(payout) AS earned FROM {{paid_deliveries}} GROUP BY ALL
) USING (order_key)
WHERE order_status != 'CLOSED'
GROUP BY ALL

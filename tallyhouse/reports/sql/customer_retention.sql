WITH closed AS (
    SELECT *, date_trunc('month', min(order_ts) OVER (PARTITION BY user_id))::DATE AS cohort_month
    FROM loaded_orders WHERE order_status = 'CLOSED'
)
SELECT cohort_month, date_diff('month', cohort_month, order_ts)::INT AS months_since, cohort_size,
       count(DISTINCT user_id) AS active_customers, count(DISTINCT order_key) AS order_count,
       coalesce(sum(product_cost), 0)::DECIMAL(20, 2) AS sales_sum,
       coalesce(sum(bonus_payment), 0)::DECIMAL(20, 2) AS bonus_payment_sum,
       coalesce(sum(bonus_grant), 0)::DECIMAL(20, 2) AS bonus_grant_sum
FROM closed
JOIN (SELECT cohort_month, count(DISTINCT user_id) AS cohort_size FROM closed GROUP BY ALL) USING (cohort_month)
LEFT JOIN (SELECT order_key, product_cost, bonus_payment, bonus_grant FROM sale_lines) USING (order_key)
GROUP BY ALL

SELECT *,
       CASE WHEN lag(month_start) OVER by_month + INTERVAL 1 MONTH = month_start
            THEN (reward_sum - lag(reward_sum) OVER by_month)::DECIMAL(20, 2) END AS reward_change,
       (sum(reward_sum) OVER (PARTITION BY restaurant_id, year(month_start) ORDER BY month_start))::DECIMAL(20, 2)
           AS reward_year_to_date
FROM (
    SELECT restaurant_id, date_trunc('month', settlement_date)::DATE AS month_start, count(*) AS trading_days,
           sum(orders_total_sum)::DECIMAL(20, 2) AS total_sum, sum(order_processing_fee)::DECIMAL(20, 2) AS fee_sum,
           sum(restaurant_reward_sum)::DECIMAL(20, 2) AS reward_sum
    FROM {{settlement_report}} GROUP BY ALL
)
WINDOW by_month AS (PARTITION BY restaurant_id ORDER BY month_start)

SELECT settlement_year, settlement_month,
       coalesce(sales, 0)::DECIMAL(20, 2) AS sales_sum, coalesce(fees, 0)::DECIMAL(20, 2) AS restaurant_fees,
       coalesce(owed_to_restaurants, 0)::DECIMAL(20, 2) AS restaurant_rewards,
       coalesce(tips, 0)::DECIMAL(20, 2) AS tips_sum,
       coalesce(owed_to_couriers, 0)::DECIMAL(20, 2) AS courier_rewards,
       (restaurant_fees + tips_sum - courier_rewards)::DECIMAL(20, 2) AS margin
FROM (
    SELECT year(settlement_date)::INT AS settlement_year, month(settlement_date)::INT AS settlement_month,
           sum(orders_total_sum) AS sales, sum(order_processing_fee) AS fees,
           sum(restaurant_reward_sum) AS owed_to_restaurants
    FROM {{settlement_report}} GROUP BY ALL
)
FULL JOIN (
    SELECT settlement_year, settlement_month, sum(courier_tips_sum) AS tips, sum(courier_reward_sum) AS owed_to_couriers
    FROM {{courier_ledger}} GROUP BY ALL
) USING (settlement_year, settlement_month)

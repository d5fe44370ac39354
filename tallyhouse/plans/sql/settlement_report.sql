SELECT restaurant_id, restaurant_name, order_ts::DATE AS settlement_date,
       sum(quantity)::BIGINT AS orders_count,
       sum(product_cost)::DECIMAL(14, 2) AS orders_total_sum,
       sum(bonus_payment)::DECIMAL(14, 2) AS orders_bonus_payment_sum,
       sum(bonus_grant)::DECIMAL(14, 2) AS orders_bonus_granted_sum,
       round(sum(product_cost) * 0.25, 2)::DECIMAL(14, 2) AS order_processing_fee,
       round(sum(product_cost) * 0.75 - sum(bonus_payment), 2)::DECIMAL(14, 2) AS restaurant_reward_sum,
       restaurant_reward_sum >= 0 AS accepted
FROM sale_lines JOIN current_restaurants USING (restaurant_id)
WHERE order_status = 'CLOSED'
GROUP BY restaurant_id, restaurant_name, settlement_date

SELECT order_key, restaurant_id, restaurant_name, order_ts::DATE AS settlement_date, order_ts, user_login,
       count(DISTINCT event_id) AS payment_count, sum(quantity)::BIGINT AS units,
       sum(product_cost)::DECIMAL(20, 2) AS total_sum,
       sum(bonus_payment)::DECIMAL(20, 2) AS bonus_payment_sum, sum(bonus_grant)::DECIMAL(20, 2) AS bonus_grant_sum
FROM sale_lines JOIN current_restaurants USING (restaurant_id) JOIN current_users USING (user_id)
WHERE order_status = 'CLOSED'
GROUP BY ALL

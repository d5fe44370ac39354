SELECT courier_id, courier_name, settlement_year, settlement_month,
       count(*) AS orders_count,
       sum(sum)::DECIMAL(14, 2) AS orders_total_sum,
       rate_avg,
       round(sum(sum) * 0.25, 2)::DECIMAL(14, 2) AS order_processing_fee,
       round(sum(payout), 2)::DECIMAL(14, 2) AS courier_order_sum,
       sum(tip_sum)::DECIMAL(14, 2) AS courier_tips_sum,
       round(sum(payout) + sum(tip_sum) * 0.95, 2)::DECIMAL(14, 2) AS courier_reward_sum,
       least(orders_total_sum, rate_avg, order_processing_fee, courier_order_sum, courier_tips_sum,
           courier_reward_sum) >= 0 AS accepted
FROM {{paid_deliveries}} JOIN current_couriers USING (courier_id)
GROUP BY courier_id, courier_name, settlement_year, settlement_month, rate_avg

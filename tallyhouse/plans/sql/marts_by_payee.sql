SELECT 'settlement_report' AS mart, restaurant_id AS payee_id, settlement_date AS period_start,
       restaurant_name AS payee_name, orders_count, orders_total_sum,
       orders_bonus_payment_sum, orders_bonus_granted_sum,
       NULL AS rate_avg, order_processing_fee, NULL AS courier_order_sum, NULL AS courier_tips_sum,
       restaurant_reward_sum AS reward_sum, accepted
FROM {{settlement_report}}
UNION ALL
SELECT 'courier_ledger', courier_id, make_date(settlement_year, settlement_month, 1), courier_name, orders_count,
       orders_total_sum, NULL, NULL, rate_avg, order_processing_fee, courier_order_sum, courier_tips_sum,
       courier_reward_sum, accepted
FROM {{courier_ledger}}

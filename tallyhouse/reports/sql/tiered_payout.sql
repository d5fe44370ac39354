SELECT delivery_id AS delivery_key, courier_id, settlement_year, settlement_month, sum AS order_sum, rate_avg,
       payout_percent,
       payout::DECIMAL(18, 4) AS payout, payout = minimum AS at_minimum
FROM {{paid_deliveries}}

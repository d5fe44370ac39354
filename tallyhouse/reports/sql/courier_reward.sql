SELECT courier_id, settlement_year, settlement_month,
       round(sum(payout) + sum(tip_sum) * 0.95, 2)::DECIMAL(14, 2) AS reward_documented,
       (trunc((sum(payout) + sum(tip_sum)) * 95) * 0.01)::DECIMAL(14, 2) AS reward_as_coded,
       (reward_documented - reward_as_coded)::DECIMAL(14, 2) AS difference
FROM {{paid_deliveries}}
GROUP BY courier_id, settlement_year, settlement_month

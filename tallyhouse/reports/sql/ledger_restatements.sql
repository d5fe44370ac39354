WITH timely AS (
    SELECT DISTINCT ON (delivery_id) records.*, year(order_ts)::INT AS settlement_year,
           month(order_ts)::INT AS settlement_month
    FROM delivery_versions AS records JOIN loaded_orders ON order_key = order_id
    WHERE records.fetched_at < date_trunc('month', order_ts) + INTERVAL 1 MONTH
    ORDER BY records.arrival_id DESC
),
closed AS (
    SELECT courier_id, settlement_year, settlement_month,
           round(sum(greatest(sum::DECIMAL(24, 2) * payout_percent * 0.01, minimum)) + sum(tip_sum) * 0.95, 2) AS reward
    FROM (
        SELECT *, (sum(rate) OVER courier_month)::BIGINT AS rate_sum, count(*) OVER courier_month AS rate_count
        FROM timely SEMI JOIN current_couriers USING (courier_id)
        WINDOW courier_month AS (PARTITION BY courier_id, settlement_year, settlement_month)
    )
    JOIN {{pay_tiers}} ON rate_sum >= rating_from * rate_count AND rate_sum < rating_below * rate_count
    GROUP BY ALL
)
SELECT courier_id, settlement_year, settlement_month,
       coalesce(reward, 0)::DECIMAL(14, 2) AS reward_at_close,
       coalesce(courier_reward_sum, 0)::DECIMAL(14, 2) AS reward_final,
       (reward_final - reward_at_close)::DECIMAL(20, 2) AS adjustment
FROM closed FULL JOIN {{courier_ledger}} USING (courier_id, settlement_year, settlement_month)
WHERE reward_final != reward_at_close

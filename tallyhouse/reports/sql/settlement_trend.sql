WITH settlements AS {{settlement_report}},
calendar AS (
    SELECT restaurant_id, unnest(generate_series(min(settlement_date), max(settlement_date), INTERVAL 1 DAY))::DATE
           AS settlement_date
    FROM settlements GROUP BY restaurant_id
)
SELECT restaurant_id, settlement_date, coalesce(restaurant_reward_sum, 0)::DECIMAL(14, 2) AS reward,
       (sum(reward) OVER (by_day RANGE INTERVAL 6 DAYS PRECEDING))::DECIMAL(20, 2) AS reward_7_days,
       (sum(reward) OVER by_day)::DECIMAL(20, 2) AS reward_to_date,
       (settlement_date - max(settlement_date) FILTER (orders_count IS NOT NULL) OVER by_day)::INT AS days_since_sale
FROM calendar LEFT JOIN settlements USING (restaurant_id, settlement_date)
WINDOW by_day AS (PARTITION BY restaurant_id ORDER BY settlement_date)

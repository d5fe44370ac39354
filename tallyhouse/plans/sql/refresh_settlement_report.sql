WITH was AS (SELECT * EXCLUDE (restaurant_name) FROM {{settlement_report as of 2024-02-01}}),
     fresh AS (SELECT * EXCLUDE (restaurant_name) FROM {{settlement_report}})
SELECT restaurant_id, settlement_date,
       CASE WHEN gone.orders_count IS NULL THEN 'inserted' WHEN come.orders_count IS NULL THEN 'deleted'
           ELSE 'updated' END AS change,
       gone.orders_total_sum AS old_total, come.orders_total_sum AS new_total,
       gone.restaurant_reward_sum AS old_reward, come.restaurant_reward_sum AS new_reward,
       (coalesce(new_reward, 0) - coalesce(old_reward, 0))::DECIMAL(20, 2) AS reward_delta
FROM (FROM was EXCEPT FROM fresh) AS gone
FULL JOIN (FROM fresh EXCEPT FROM was) AS come USING (restaurant_id, settlement_date)

WITH was AS (SELECT * EXCLUDE (courier_name) FROM {{courier_ledger as of 2024-02-01}}),
     fresh AS (SELECT * EXCLUDE (courier_name) FROM {{courier_ledger}})
SELECT courier_id, settlement_year, settlement_month,
       CASE WHEN gone.orders_count IS NULL THEN 'inserted' WHEN come.orders_count IS NULL THEN 'deleted'
           ELSE 'updated' END AS change,
       gone.rate_avg AS old_rate_avg, come.rate_avg AS new_rate_avg,
       gone.courier_reward_sum AS old_reward, come.courier_reward_sum AS new_reward,
       (coalesce(new_reward, 0) - coalesce(old_reward, 0))::DECIMAL(20, 2) AS reward_delta
FROM (FROM was EXCEPT FROM fresh) AS gone
FULL JOIN (FROM fresh EXCEPT FROM was) AS come USING (courier_id, settlement_year, settlement_month)

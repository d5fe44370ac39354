SELECT table_name, row_count, control_sum::DECIMAL(20, 2) AS control_sum
FROM (
    SELECT 'stg_bonus_ranks' AS table_name, count(*) AS row_count, NULL AS control_sum FROM {{stg_bonus_ranks}}
    UNION ALL SELECT 'stg_bonus_users', count(*), NULL FROM {{stg_bonus_users}}
    UNION ALL SELECT 'stg_bonus_events', count(*), NULL FROM {{stg_bonus_events}}
    UNION ALL SELECT 'stg_' || collection, rows_staged, NULL FROM {{stage_order_system}}
    UNION ALL SELECT 'stg_api_' || endpoint, rows_staged, NULL FROM {{stage_courier_api}}
    UNION ALL SELECT 'dm_users', count(*), NULL FROM {{dm_users}}
    UNION ALL SELECT 'dm_restaurants', count(*), NULL FROM {{dm_restaurants}}
    UNION ALL SELECT 'dm_products', count(*), coalesce(sum(product_price), 0) FROM {{dm_products}}
    UNION ALL SELECT 'dm_timestamps', count(*), NULL FROM {{dm_timestamps}}
    UNION ALL SELECT 'dm_orders', count(*), NULL FROM {{dm_orders}}
    UNION ALL SELECT 'dm_couriers', count(*), NULL FROM {{dm_couriers}}
    UNION ALL SELECT 'dm_deliveries', count(*), coalesce(sum(sum), 0) FROM {{dm_deliveries}}
    UNION ALL SELECT 'fct_product_sales', count(*), coalesce(sum(total_sum), 0) FROM {{fct_product_sales}}
    UNION ALL SELECT 'settlement_report', count(*), coalesce(sum(restaurant_reward_sum), 0) FROM {{settlement_report}}
        WHERE accepted
    UNION ALL SELECT 'courier_ledger', count(*), coalesce(sum(courier_reward_sum), 0) FROM {{courier_ledger}}
        WHERE accepted
)

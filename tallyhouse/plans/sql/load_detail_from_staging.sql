WITH taken AS (
    SELECT source, arrival_id,
           is_taken AND (source != 'api_deliveries' OR update_ts >= TIMESTAMP '2023-10-08') AS is_taken
    FROM {{staged_arrivals}} WHERE source != 'api_restaurants'
),
valid AS (
    SELECT 'users' AS source, arrival_id, 'superseded' AS if_valid FROM user_versions
    UNION ALL SELECT 'restaurants', arrival_id, 'superseded' FROM restaurant_versions
    UNION ALL SELECT 'orders', arrival_id, 'superseded' FROM order_versions
    UNION ALL SELECT 'api_couriers', arrival_id, 'superseded' FROM courier_versions
    UNION ALL SELECT 'api_deliveries', arrival_id, 'superseded' FROM delivery_versions
),
newest AS (
    SELECT 'users' AS source, arrival_id, 'loaded' AS if_current FROM current_users
    UNION ALL SELECT 'restaurants', arrival_id, 'loaded' FROM current_restaurants
    UNION ALL SELECT 'api_couriers', arrival_id, 'loaded' FROM current_couriers
    UNION ALL SELECT 'orders', arrival_id, if(order_key IN (SELECT order_key FROM loaded_orders), 'loaded', 'pending')
    FROM current_orders
    UNION ALL SELECT 'api_deliveries', arrival_id, if(
        order_id IN (SELECT order_key FROM loaded_orders) AND courier_id IN (SELECT courier_id FROM current_couriers),
        'loaded', 'pending')
    FROM (
        SELECT DISTINCT ON (delivery_id) * FROM delivery_versions
        WHERE delivery_ts >= TIMESTAMP '2023-10-08' ORDER BY arrival_id DESC
    )
)
SELECT if(source LIKE 'api%', source, source[:-2] || '_docs') AS source_table, arrival_id AS row_id,
       if(is_taken, coalesce(if_current, if_valid, 'rejected'), 'not_staged') AS outcome
FROM taken LEFT JOIN valid USING (source, arrival_id) LEFT JOIN newest USING (source, arrival_id)
UNION ALL
SELECT 'bonus_outbox', event_id,
       CASE WHEN reason IS NOT NULL THEN 'rejected'
            WHEN event_id IN (SELECT event_id FROM {{resolve_all_or_none}}) THEN 'pending' ELSE 'loaded' END
FROM judged_payments

SELECT source_table, key_value, count(*) AS row_count, count(DISTINCT payload) AS distinct_payloads
FROM (
    SELECT 'user_docs' AS source_table, object_id AS key_value, payload FROM user_docs
    UNION ALL SELECT 'restaurant_docs', object_id, payload FROM restaurant_docs
    UNION ALL SELECT 'order_docs', object_id, payload FROM order_docs
    UNION ALL SELECT 'bonus_outbox', id::VARCHAR, event_value FROM bonus_outbox
    UNION ALL SELECT 'api_couriers', courier_id, payload FROM courier_rows
    UNION ALL SELECT 'api_deliveries', delivery_id, payload FROM delivery_rows
)
WHERE key_value IS NOT NULL GROUP BY ALL HAVING row_count > 1

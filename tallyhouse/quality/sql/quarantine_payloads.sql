WITH judged AS (
    SELECT 'user_docs' AS source_table, arrival_id, payload, doc, json_extract_string(doc, ['name', 'login']) AS fields,
           true AS is_typed, update_ts > TIMESTAMP '2022-01-01' AS meets_rule
    FROM user_rows
    UNION ALL
    SELECT 'restaurant_docs', arrival_id, payload, doc, [doc ->> 'name'], true, update_ts > TIMESTAMP '2022-01-01'
    FROM restaurant_rows
    UNION ALL
    SELECT 'order_docs', arrival_id, payload, doc, [doc ->> 'date', order_status, restaurant_id, user_id],
           order_ts IS NOT NULL,
           update_ts > TIMESTAMP '2022-01-01' AND year(order_ts) BETWEEN 2022 AND 2499
    FROM order_rows
    UNION ALL
    SELECT 'api_couriers', arrival_id, payload, doc, [courier_id, courier_name], true, true FROM courier_rows
    UNION ALL
    SELECT 'api_deliveries', arrival_id, payload, doc,
           json_extract_string(doc, ['delivery_id', 'order_id', 'courier_id', 'delivery_ts', 'address', 'rate', 'sum',
               'tip_sum']),
           is_typed, is_valid
    FROM delivery_rows
)
SELECT source_table, arrival_id AS row_id,
       CASE WHEN doc IS NULL THEN 'unreadable' WHEN list_count(fields) < len(fields) THEN 'missing_field'
            WHEN NOT is_typed THEN 'mistyped_field' WHEN meets_rule IS NOT TRUE THEN 'broken_rule' END AS reason,
       payload AS raw_text
FROM judged WHERE reason IS NOT NULL
UNION ALL SELECT 'bonus_outbox', event_id, reason, event_value FROM judged_payments WHERE reason IS NOT NULL

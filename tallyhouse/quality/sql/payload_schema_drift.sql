SELECT source_table, member_name,
       CASE kind WHEN 'VARCHAR' THEN 'string' WHEN 'UBIGINT' THEN 'number' WHEN 'BIGINT' THEN 'number'
                 WHEN 'DOUBLE' THEN 'number' ELSE lower(kind) END AS json_type,
       count(*) AS row_count, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (
    SELECT source_table, fetched_at, unnest(json_keys(doc)) AS member_name, unnest(json_type(doc, '$.*')) AS kind
    FROM (
        SELECT 'user_docs' AS source_table, fetched_at, doc FROM user_rows
        UNION ALL SELECT 'restaurant_docs', fetched_at, doc FROM restaurant_rows
        UNION ALL SELECT 'order_docs', fetched_at, doc FROM order_rows
        UNION ALL SELECT 'api_deliveries', fetched_at, doc FROM delivery_rows
    )
)
GROUP BY ALL

WITH delays AS (
    SELECT source_table, min(fetched_at) - update_ts AS delay
    FROM (
        SELECT 'user_docs' AS source_table, object_id, update_ts, fetched_at FROM user_docs
        UNION ALL SELECT 'restaurant_docs', object_id, update_ts, fetched_at FROM restaurant_docs
        UNION ALL SELECT 'order_docs', object_id, update_ts, fetched_at FROM order_docs
    )
    WHERE update_ts > TIMESTAMP '2022-01-01'
    GROUP BY source_table, object_id, update_ts
)
SELECT source_table, overlap_hours, count(*) AS update_count,
       count(*) FILTER (delay > to_hours(overlap_hours)) AS later_count
FROM (SELECT *, unnest([1, 6, 24, 72, 168, 336, 720]) AS overlap_hours FROM delays)
GROUP BY ALL

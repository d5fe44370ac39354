WITH states AS (
    FROM (SELECT DISTINCT ON (order_key, update_ts) * FROM order_versions ORDER BY arrival_id DESC)
    QUALIFY order_status IS DISTINCT FROM lag(order_status) OVER (PARTITION BY order_key ORDER BY update_ts)
)
SELECT restaurant_id, from_status, order_status AS to_status, count(*) AS change_count,
       sum(duration)::BIGINT AS total_seconds, max(duration) AS max_seconds
FROM (
    SELECT *, lag(order_status) OVER in_time AS from_status,
           date_diff('second', lag(update_ts) OVER in_time, update_ts) AS duration
    FROM states WINDOW in_time AS (PARTITION BY order_key ORDER BY update_ts)
)
WHERE from_status IS NOT NULL
GROUP BY ALL

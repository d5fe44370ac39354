SELECT * FROM (
    SELECT DISTINCT ON (object_id, update_ts) object_id, update_ts, fetched_at,
           greatest(max(update_ts) OVER (ORDER BY fetched_at RANGE BETWEEN UNBOUNDED PRECEDING
               AND INTERVAL 1 MICROSECOND PRECEDING),
                    TIMESTAMP '2022-01-01') AS cursor_ts,
           update_ts = max(update_ts) OVER (PARTITION BY object_id) AS is_newest
    FROM order_docs WHERE update_ts IS NOT NULL ORDER BY fetched_at
)
WHERE update_ts <= cursor_ts

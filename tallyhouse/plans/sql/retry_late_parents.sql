SELECT order_key, min(run_no) AS seen_run, min(run_no) FILTER (is_loaded) AS loaded_run,
       (count(*) FILTER (NOT is_loaded))::INT AS runs_pending,
       CASE WHEN bool_or(is_loaded AND run_no = 3) THEN 'loaded' ELSE 'pending' END AS state
FROM (
    SELECT 1 AS run_no, * FROM {{order_states as of 2023-12-01}}
    UNION ALL SELECT 2, * FROM {{order_states as of 2024-02-01}}
    UNION ALL SELECT 3, * FROM {{order_states}}
)
GROUP BY order_key

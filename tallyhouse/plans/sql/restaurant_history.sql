SELECT restaurant_id, (row_number() OVER in_time)::INT AS version_no, restaurant_name, active_from,
       lead(active_from, 1, TIMESTAMP '2099-12-31') OVER in_time AS active_to
FROM (
    FROM {{restaurant_snapshots}}
    QUALIFY restaurant_name IS DISTINCT FROM lag(restaurant_name) OVER (PARTITION BY restaurant_id ORDER BY active_from)
)
WINDOW in_time AS (PARTITION BY restaurant_id ORDER BY active_from)

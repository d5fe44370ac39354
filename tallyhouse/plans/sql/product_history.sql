-- A version is an unbroken run of snapshot numbers with the same name and price.
WITH snapshots AS (
    SELECT arrival_id, active_from, row_number() OVER in_time AS snapshot_no,
           lead(active_from, 1, TIMESTAMP '2099-12-31') OVER in_time AS next_from
    FROM {{restaurant_snapshots}} WINDOW in_time AS (PARTITION BY restaurant_id ORDER BY active_from)
),
offers AS (
    SELECT DISTINCT ON (arrival_id, product_id) * FROM listings JOIN snapshots USING (arrival_id)
    ORDER BY menu_position DESC
)
SELECT restaurant_id, product_id, min(active_from) AS active_from, arg_max(next_from, snapshot_no) AS active_to,
       product_name, product_price
FROM (
    SELECT *, snapshot_no - row_number() OVER (
        PARTITION BY restaurant_id, product_id, product_name, product_price ORDER BY snapshot_no) AS run
    FROM offers
)
GROUP BY restaurant_id, product_id, product_name, product_price, run

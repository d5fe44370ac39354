-- Every polled row with its envelope, and whether staging takes it. Whole numbers are spelt without a fraction.
SELECT *, regexp_replace(json_normalize(doc), '(":-?\d+)\.0([,}])', '\1\2', 'g') AS object_value
FROM (
    SELECT source, object_id, arrival_id, update_ts, fetched_at, doc,
           coalesce(doc IS NOT NULL AND update_ts > TIMESTAMP '2022-01-01', false) AS is_taken
    FROM (
        SELECT 'users' AS source, * FROM user_rows
        UNION ALL BY NAME SELECT 'restaurants' AS source, * FROM restaurant_rows
        UNION ALL BY NAME SELECT 'orders' AS source, * FROM order_rows
    )
    UNION ALL SELECT 'api_couriers', courier_id, arrival_id, fetched_at, fetched_at, doc, courier_id IS NOT NULL
        FROM courier_rows
    UNION ALL SELECT 'api_restaurants', restaurant_id, arrival_id, fetched_at, fetched_at, doc,
    restaurant_id IS NOT NULL
              FROM listed_restaurant_rows
    UNION ALL SELECT 'api_deliveries', delivery_id, arrival_id, delivery_ts, fetched_at, doc,
                     coalesce(delivery_id IS NOT NULL AND delivery_ts >= TIMESTAMP '2022-01-01', false)
              FROM delivery_rows
)

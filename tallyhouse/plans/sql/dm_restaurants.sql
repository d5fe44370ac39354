SELECT restaurant_id, restaurant_name, date_trunc('second', update_ts) AS active_from,
       TIMESTAMP '2099-12-31' AS active_to
FROM current_restaurants

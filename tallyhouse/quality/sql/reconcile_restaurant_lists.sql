SELECT restaurant_id, restaurant_name AS store_name, api_name,
       CASE WHEN api_name IS NULL THEN 'only_store' WHEN store_name IS NULL THEN 'only_api'
            WHEN store_name = api_name THEN 'same_name' ELSE 'name_differs' END AS verdict
FROM current_restaurants
FULL JOIN (
    SELECT restaurant_id, arg_max(restaurant_name, arrival_id) AS api_name
    FROM listed_restaurant_rows WHERE restaurant_id IS NOT NULL AND restaurant_name IS NOT NULL GROUP BY restaurant_id
) USING (restaurant_id)

SELECT 'order' AS kind, order_key AS record_key,
       if(restaurant_id IN (SELECT restaurant_id FROM current_restaurants), 'user', 'restaurant') AS missing_parent,
       if(restaurant_id IN (SELECT restaurant_id FROM current_restaurants), user_id, restaurant_id) AS missing_key,
       fetched_at
FROM current_orders ANTI JOIN loaded_orders USING (order_key)
UNION ALL
SELECT 'delivery', delivery_id,
       if(courier_id IN (SELECT courier_id FROM current_couriers), 'order', 'courier'),
       if(courier_id IN (SELECT courier_id FROM current_couriers), order_id, courier_id), fetched_at
FROM current_deliveries ANTI JOIN loaded_deliveries USING (delivery_id)

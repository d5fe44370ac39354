SELECT arrival_id, delivery_id, order_id, courier_id, delivery_ts, address, rate, sum, tip_sum,
       concat_ws(',',
           if(delivery_id IS NULL, 'delivery_id', NULL), if(order_id IS NULL, 'order_id', NULL),
           if(courier_id IS NULL, 'courier_id', NULL), if(delivery_ts IS NULL, 'delivery_ts', NULL),
           if(address IS NULL, 'address', NULL), if(rate IS NULL, 'rate', NULL),
           if(sum IS NULL, 'sum', NULL), if(tip_sum IS NULL, 'tip_sum', NULL)) AS bad_fields
FROM delivery_rows

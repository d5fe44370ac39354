SELECT arrival_id, object_value AS canonical,
       CASE WHEN doc IS NOT NULL THEN min(arrival_id) OVER (PARTITION BY object_value) END AS first_arrival_id
FROM {{staged_arrivals}} WHERE source = 'orders'

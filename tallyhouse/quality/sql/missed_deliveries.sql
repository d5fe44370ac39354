SELECT DISTINCT ON (delivery_id) delivery_id, courier_id, order_id, sum,
       count(*) OVER (PARTITION BY delivery_id) AS times_seen,
       if(delivery_id IN (SELECT delivery_id FROM delivery_rows), 'only_invalid', 'never_arrived') AS cause
FROM paged_deliveries ANTI JOIN delivery_versions USING (delivery_id)
WHERE is_valid AND http_status < 400
ORDER BY response_id DESC, item_no DESC

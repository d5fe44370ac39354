SELECT DISTINCT ON (delivery_id) delivery_id, response_id, delivery_ts, order_id, courier_id
FROM paged_deliveries
WHERE delivery_id IS NOT NULL AND delivery_ts IS NOT NULL AND (from_ts IS NULL OR delivery_ts >= from_ts)
  AND response_id IN (SELECT response_id FROM {{walked_pages}} WHERE is_complete)
ORDER BY response_id DESC, item_no DESC

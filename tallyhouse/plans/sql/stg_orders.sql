SELECT DISTINCT ON (object_id) object_id, arrival_id, update_ts, object_value
FROM {{staged_arrivals}} WHERE source = 'orders' AND is_taken ORDER BY update_ts DESC, arrival_id DESC

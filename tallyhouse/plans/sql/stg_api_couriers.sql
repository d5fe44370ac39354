SELECT DISTINCT ON (object_id) object_id, arrival_id, update_ts, object_value
FROM {{staged_arrivals}} WHERE source = 'api_couriers' AND is_taken ORDER BY arrival_id

SELECT DISTINCT ON (restaurant_id, active_from) *, date_trunc('second', update_ts) AS active_from
FROM restaurant_versions ORDER BY update_ts DESC, arrival_id DESC

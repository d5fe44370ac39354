SELECT (row_number() OVER (ORDER BY update_ts, object_id))::INT AS batch_position, update_ts, object_id,
       max(arrival_id) AS arrival_id
FROM user_docs
WHERE update_ts > TIMESTAMP '2024-01-16 03:00:00' OR (update_ts = TIMESTAMP '2024-01-16 03:00:00' AND object_id > '63')
GROUP BY update_ts, object_id
QUALIFY batch_position <= 1000

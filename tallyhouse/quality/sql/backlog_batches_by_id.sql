SELECT batch_no, lag(max(id), 1, -1) OVER (ORDER BY batch_no) AS after_id, max(id) AS last_id,
       count(*) AS row_count, max(event_ts) AS latest_event_ts
FROM (SELECT *, (row_number() OVER (ORDER BY id) + 999) // 1000 AS batch_no FROM outbox_events)
GROUP BY batch_no

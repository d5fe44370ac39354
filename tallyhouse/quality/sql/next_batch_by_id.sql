SELECT (row_number() OVER (ORDER BY id))::INT AS batch_position, * FROM outbox_events QUALIFY batch_position <= 1000

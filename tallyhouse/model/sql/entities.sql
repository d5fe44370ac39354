-- Valid, current and loaded records of every feed. A value that does not match its type's pattern casts to null.
WITH
user_rows AS (
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN try_cast(payload AS JSON) END AS doc
    FROM user_docs WHERE fetched_at < $as_of
),
restaurant_rows AS (
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN try_cast(payload AS JSON) END AS doc
    FROM restaurant_docs WHERE fetched_at < $as_of
),
order_rows AS (
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN try_cast(payload AS JSON) END AS doc,
           doc ->> 'final_status' AS order_status,
           try_cast(
               regexp_extract(doc ->> 'date', '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP
           ) AS order_ts,
           doc ->> '$.restaurant.id' AS restaurant_id,
           doc ->> '$.user.id' AS user_id
    FROM order_docs WHERE fetched_at < $as_of
),
courier_rows AS (
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN try_cast(payload AS JSON) END AS doc,
           doc ->> '_id' AS courier_id, doc ->> 'name' AS courier_name
    FROM api_couriers WHERE fetched_at < $as_of
),
listed_restaurant_rows AS (
    SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN try_cast(payload AS JSON) END AS doc,
           doc ->> '_id' AS restaurant_id, doc ->> 'name' AS restaurant_name
    FROM api_restaurants WHERE fetched_at < $as_of
),
page_rows AS (
    SELECT *, CASE WHEN json_type(try_cast(body AS JSON)) = 'ARRAY'
           THEN json_extract(try_cast(body AS JSON), '$[*]') END AS records
    FROM api_pages WHERE fetched_at < $as_of
),
page_records AS (
    SELECT * EXCLUDE (body, records), unnest(records) AS doc, (generate_subscripts(records, 1) - 1)::INT AS item_no
    FROM page_rows
),
served_deliveries AS (
    SELECT *,
           doc ->> 'delivery_id' AS delivery_id,
           doc ->> 'order_id' AS order_id,
           doc ->> 'courier_id' AS courier_id,
           try_cast(
               regexp_extract(doc ->> 'delivery_ts', '^\d{4}-\d\d-\d\d[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d{1,6})?$')
                   AS TIMESTAMP
           ) AS delivery_ts,
           doc ->> 'address' AS address,
           try_cast(regexp_extract(doc ->> 'rate', '^-?\d{1,9}$') AS INT) AS rate,
           try_cast(regexp_extract(doc ->> 'sum', '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$') AS DECIMAL(14, 2)) AS sum,
           try_cast(
               regexp_extract(doc ->> 'tip_sum', '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$') AS DECIMAL(14, 2)
           ) AS tip_sum,
           (delivery_id || order_id || courier_id || delivery_ts || address || rate || sum || tip_sum) IS NOT NULL
               AS is_typed,
           is_typed AND delivery_ts >= TIMESTAMP '2022-01-01' AS is_valid
    FROM (
        SELECT *, CASE WHEN json_type(try_cast(payload AS JSON)) = 'OBJECT' THEN try_cast(payload AS JSON) END AS doc
        FROM api_deliveries WHERE fetched_at < $as_of
        UNION ALL BY NAME
        SELECT * FROM page_records WHERE endpoint = 'deliveries'
    )
),
delivery_rows AS (SELECT * FROM served_deliveries WHERE arrival_id IS NOT NULL),
paged_deliveries AS (SELECT * FROM served_deliveries WHERE response_id IS NOT NULL),
outbox_events AS (
    SELECT DISTINCT * FROM bonus_outbox
    WHERE id >= 0 AND coalesce(id < (SELECT min(id) FROM bonus_outbox WHERE event_ts >= $as_of), true)
),
payment_rows AS (
    SELECT id AS event_id, event_ts, event_value,
           CASE WHEN json_type(try_cast(event_value AS JSON)) = 'OBJECT' THEN try_cast(event_value AS JSON) END AS doc,
           try_cast(regexp_extract(doc ->> 'user_id', '^-?\d{1,18}$') AS BIGINT) AS account_id,
           doc ->> 'order_id' AS order_key,
           try_cast(
               regexp_extract(doc ->> 'order_date', '^\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d$') AS TIMESTAMP
           ) AS order_date
    FROM outbox_events WHERE event_type = 'bonus_transaction'
),
line_rows AS (
    SELECT event_id, line_no, line,
           line ->> 'product_id' AS product_id,
           line ->> 'product_name' AS product_name,
           try_cast(regexp_extract(line ->> 'quantity', '^-?\d{1,9}$') AS INT) AS quantity,
           try_cast(
               regexp_extract(line ->> 'price', '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$') AS DECIMAL(14, 2)
           ) AS price,
           try_cast(
               regexp_extract(line ->> 'product_cost', '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$') AS DECIMAL(14, 2)
           ) AS product_cost,
           try_cast(
               regexp_extract(line ->> 'bonus_payment', '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$') AS DECIMAL(14, 2)
           ) AS bonus_payment,
           try_cast(
               regexp_extract(line ->> 'bonus_grant', '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$') AS DECIMAL(14, 2)
           ) AS bonus_grant
    FROM (
        SELECT event_id, unnest(lines) AS line, (generate_subscripts(lines, 1) - 1)::INT AS line_no
        FROM (SELECT event_id, json_extract(doc, '$.product_payments[*]') AS lines FROM payment_rows)
    )
),
judged_payments AS (
    SELECT *,
           CASE
               WHEN doc IS NULL THEN 'unreadable'
               WHEN list_count(json_extract_string(doc, ['user_id', 'order_id', 'order_date', 'product_payments'])) < 4
                   OR event_id IN (
                       SELECT event_id FROM line_rows
                       WHERE coalesce(list_count(json_extract_string(line,
                           ['product_id', 'product_name', 'price', 'quantity', 'product_cost', 'bonus_payment',
                               'bonus_grant'])), 0) < 7
                   ) THEN 'missing_field'
               WHEN account_id IS NULL OR order_date IS NULL OR json_type(doc, '$.product_payments') != 'ARRAY'
                   OR event_id IN (
                       SELECT event_id FROM line_rows
                       WHERE price + quantity + product_cost + bonus_payment + bonus_grant IS NULL
                   ) THEN 'mistyped_field'
               WHEN event_id IN (
                       SELECT event_id FROM line_rows
                       WHERE least(price, quantity, product_cost, bonus_payment, bonus_grant) < 0
                   ) THEN 'broken_rule'
           END AS reason
    FROM payment_rows
),
payment_lines AS (
    SELECT line_rows.* EXCLUDE (line), order_key, order_date
    FROM line_rows JOIN judged_payments USING (event_id) WHERE reason IS NULL
),
payments AS (
    SELECT event_id, event_ts, account_id, order_key, count(line_no) AS line_count,
           coalesce(sum(product_cost), 0) AS cost, coalesce(sum(bonus_payment), 0) AS spent,
           coalesce(sum(bonus_grant), 0) AS granted
    FROM judged_payments LEFT JOIN line_rows USING (event_id) WHERE reason IS NULL GROUP BY ALL
),
user_versions AS (
    SELECT object_id AS user_id, update_ts, arrival_id, doc ->> 'name' AS user_name, doc ->> 'login' AS user_login
    FROM user_rows WHERE update_ts > TIMESTAMP '2022-01-01' AND user_name IS NOT NULL AND user_login IS NOT NULL
),
restaurant_versions AS (
    SELECT object_id AS restaurant_id, update_ts, arrival_id, doc ->> 'name' AS restaurant_name
    FROM restaurant_rows WHERE update_ts > TIMESTAMP '2022-01-01' AND restaurant_name IS NOT NULL
),
menu_rows AS (
    SELECT arrival_id, menu_position, item ->> '_id' AS product_id, item ->> 'name' AS product_name,
           try_cast(
               regexp_extract(item ->> 'price', '^-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?$') AS DECIMAL(14, 2)
           ) AS product_price
    FROM (
        SELECT arrival_id, unnest(menu) AS item, generate_subscripts(menu, 1) AS menu_position
        FROM (SELECT arrival_id, json_extract(doc, '$.menu[*]') AS menu FROM restaurant_rows)
    )
),
listings AS (
    SELECT * FROM menu_rows JOIN restaurant_versions USING (arrival_id)
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND product_price >= 0
),
order_versions AS (
    SELECT object_id AS order_key, update_ts, arrival_id, fetched_at, order_status, order_ts, restaurant_id, user_id
    FROM order_rows
    WHERE update_ts > TIMESTAMP '2022-01-01' AND year(order_ts) BETWEEN 2022 AND 2499
      AND (order_status || restaurant_id || user_id) IS NOT NULL
),
courier_versions AS (SELECT * FROM courier_rows WHERE courier_id IS NOT NULL AND courier_name IS NOT NULL),
delivery_versions AS (SELECT * FROM delivery_rows WHERE is_valid),
current_users AS (SELECT DISTINCT ON (user_id) * FROM user_versions ORDER BY update_ts DESC, arrival_id DESC),
current_restaurants AS (
    SELECT DISTINCT ON (restaurant_id) * FROM restaurant_versions ORDER BY update_ts DESC, arrival_id DESC
),
current_products AS (
    SELECT DISTINCT ON (product_id) * FROM listings ORDER BY update_ts DESC, arrival_id DESC, menu_position DESC
),
current_orders AS (SELECT DISTINCT ON (order_key) * FROM order_versions ORDER BY update_ts DESC, arrival_id DESC),
current_couriers AS (SELECT DISTINCT ON (courier_id) * FROM courier_versions ORDER BY arrival_id),
current_deliveries AS (SELECT DISTINCT ON (delivery_id) * FROM delivery_versions ORDER BY arrival_id DESC),
loaded_orders AS (
    SELECT * FROM current_orders SEMI JOIN current_restaurants USING (restaurant_id)
    SEMI JOIN current_users USING (user_id)
),
loaded_deliveries AS (
    SELECT deliveries.*, year(order_ts)::INT AS settlement_year, month(order_ts)::INT AS settlement_month
    FROM current_deliveries AS deliveries
    JOIN loaded_orders ON order_key = order_id
    SEMI JOIN current_couriers USING (courier_id)
),
sale_lines AS (
    SELECT * FROM payment_lines JOIN loaded_orders USING (order_key)
    WHERE event_id NOT IN (SELECT event_id FROM payment_lines ANTI JOIN current_products USING (product_id))
)

SELECT event_id, line_no, payment_lines.product_id, price AS paid_price, product_price AS menu_price,
       ((price::DECIMAL(26, 2) - product_price) * quantity)::DECIMAL(26, 2) AS overcharge
FROM payment_lines
ASOF LEFT JOIN (SELECT DISTINCT ON (product_id, update_ts) * FROM listings ORDER BY arrival_id DESC, menu_position DESC)
    AS prices
  ON prices.product_id = payment_lines.product_id AND order_date >= update_ts
WHERE price IS DISTINCT FROM product_price

SELECT event_id, line_no, order_key, product_id, quantity AS count, price, product_cost AS total_sum, bonus_payment,
       bonus_grant
FROM sale_lines

SELECT 'order_year' AS rule_name, count(*) AS examined, count(*) - count(order_ts) AS null_values,
       count(*) FILTER (year(order_ts) NOT BETWEEN 2022 AND 2499) AS violations
FROM order_rows WHERE doc IS NOT NULL
UNION ALL SELECT 'product_price', count(*), count(*) - count(product_price), count(*) FILTER (product_price < 0)
    FROM menu_rows
UNION ALL SELECT 'line_price', count(*), count(*) - count(price), count(*) FILTER (price < 0) FROM line_rows
UNION ALL SELECT 'line_quantity', count(*), count(*) - count(quantity), count(*) FILTER (quantity < 0) FROM line_rows
UNION ALL SELECT 'line_product_cost', count(*), count(*) - count(product_cost), count(*) FILTER (product_cost < 0)
    FROM line_rows
UNION ALL SELECT 'line_bonus_payment', count(*), count(*) - count(bonus_payment), count(*) FILTER (bonus_payment < 0)
    FROM line_rows
UNION ALL SELECT 'line_bonus_grant', count(*), count(*) - count(bonus_grant), count(*) FILTER (bonus_grant < 0)
    FROM line_rows

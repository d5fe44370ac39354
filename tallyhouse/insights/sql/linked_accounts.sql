-- Every user is tied to the least user of each shared value; the least id then spreads until nothing changes.
WITH RECURSIVE traits AS (
    SELECT DISTINCT user_id, kind,
           translate(trim(value, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS trait
    FROM (
        SELECT user_id, 'login' AS kind, user_login AS value FROM current_users
        UNION ALL
        SELECT user_id, 'address', address
        FROM current_deliveries JOIN current_orders ON order_key = order_id SEMI JOIN current_users USING (user_id)
    )
    WHERE trait != ''
),
ties AS (SELECT DISTINCT user_id, min(user_id) OVER (PARTITION BY kind, trait) AS other FROM traits),
links AS (SELECT user_id, other FROM ties UNION SELECT other, user_id FROM ties),
reached AS (
    SELECT user_id, user_id AS group_id FROM current_users
    WHERE user_id NOT IN (SELECT user_id FROM links WHERE other < user_id)
    UNION
    SELECT other, group_id FROM reached JOIN links USING (user_id) WHERE group_id < other
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT user_id, min(group_id) AS group_id FROM reached GROUP BY user_id)

SELECT DISTINCT ON (accounts.id) accounts.id AS account_id, order_user_id, user_login,
       coalesce(spending, 0)::DECIMAL(20, 2) AS spent_sum,
       bonus_ranks.id AS rank_id, name AS rank_name, bonus_percent
FROM bonus_users AS accounts
LEFT JOIN current_users ON user_id = order_user_id
LEFT JOIN (SELECT account_id AS payer, sum(cost) AS spending FROM payments GROUP BY ALL) ON payer = accounts.id
LEFT JOIN bonus_ranks ON min_payment_threshold <= coalesce(spending, 0)
ORDER BY min_payment_threshold DESC, bonus_ranks.id DESC

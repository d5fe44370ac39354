SELECT *, min(balance) OVER (PARTITION BY account_id ORDER BY event_id) AS lowest_balance
FROM (
    SELECT event_id, account_id, granted::DECIMAL(20, 2) AS granted, spent::DECIMAL(20, 2) AS spent,
           (sum(granted - spent) OVER (PARTITION BY account_id ORDER BY event_id))::DECIMAL(20, 2) AS balance
    FROM payments
)

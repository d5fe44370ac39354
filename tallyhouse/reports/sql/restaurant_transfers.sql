-- Walks each restaurant's days one by one, carrying its debt.
WITH RECURSIVE
days AS (
    SELECT restaurant_id, settlement_date, restaurant_reward_sum AS reward,
           row_number() OVER (PARTITION BY restaurant_id ORDER BY settlement_date) AS day_no
    FROM {{settlement_report}}
),
walk AS (
    SELECT *, reward::DECIMAL(20, 2) AS due FROM days WHERE day_no = 1
    UNION ALL
    SELECT days.*, days.reward + least(walk.due, 0)
    FROM walk JOIN days ON days.restaurant_id = walk.restaurant_id AND days.day_no = walk.day_no + 1
)
SELECT restaurant_id, settlement_date, reward, greatest(due, 0) AS transfer, greatest(-due, 0) AS debt FROM walk

-- Each loaded delivery with its month's mean rating, rounded in integer arithmetic, and its payout.
SELECT *,
       (sign(rate_sum) * ((200 * abs(rate_sum) + rate_count) // (2 * rate_count)) * 0.01)::DECIMAL(14, 2) AS rate_avg,
       greatest(sum::DECIMAL(24, 2) * payout_percent * 0.01, minimum) AS payout
FROM (
    SELECT *, (sum(rate) OVER courier_month)::BIGINT AS rate_sum, count(*) OVER courier_month AS rate_count
    FROM loaded_deliveries WINDOW courier_month AS (PARTITION BY courier_id, settlement_year, settlement_month)
)
JOIN {{pay_tiers}} ON rate_sum >= rating_from * rate_count AND rate_sum < rating_below * rate_count

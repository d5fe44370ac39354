WITH tiers AS (
    SELECT courier_id, make_date(settlement_year, settlement_month, 1) AS month_start, payout_percent,
           count(*) AS deliveries
    FROM {{paid_deliveries}} GROUP BY ALL
)
SELECT tiers.month_start, coalesce(earlier.payout_percent, 0) AS from_percent, tiers.payout_percent AS to_percent,
       count(*) AS courier_count, sum(tiers.deliveries)::BIGINT AS delivery_count
FROM tiers
LEFT JOIN tiers AS earlier ON earlier.courier_id = tiers.courier_id
    AND earlier.month_start + INTERVAL 1 MONTH = tiers.month_start
GROUP BY ALL

WITH issued AS {{settlement_report as of 2024-02-01}}, fresh AS {{settlement_report}}
SELECT fresh.* EXCLUDE (accepted) REPLACE (issued.restaurant_name AS restaurant_name), 'matched' AS outcome
FROM fresh JOIN issued USING (restaurant_id, settlement_date)
UNION ALL SELECT * EXCLUDE (accepted), 'inserted' FROM fresh ANTI JOIN issued USING (restaurant_id, settlement_date)
UNION ALL SELECT * EXCLUDE (accepted), 'kept' FROM issued ANTI JOIN fresh USING (restaurant_id, settlement_date)

SELECT 1 AS run_no, * FROM {{warehouse_full_load as of 2024-02-01}}
UNION ALL SELECT 2, * FROM {{warehouse_full_load}}

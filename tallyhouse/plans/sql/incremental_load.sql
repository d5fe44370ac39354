WITH taken AS (
    SELECT object_id, update_ts, row_number() OVER (ORDER BY update_ts, arrival_id) AS version,
           CASE WHEN fetched_at < DATE '2023-12-01' THEN 1 WHEN fetched_at < DATE '2024-02-01' THEN 2
               ELSE 3 END AS run_no
    FROM order_rows WHERE doc IS NOT NULL AND update_ts > TIMESTAMP '2022-01-01'
),
run_keys AS (
    SELECT run_no, count(*) AS versions, max(update_ts) AS update_ts, max(version) AS best,
           max(max(version)) OVER (PARTITION BY object_id
               ORDER BY run_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS held
    FROM taken GROUP BY run_no, object_id
)
SELECT run_no, coalesce(sum(versions), 0)::BIGINT AS rows_taken,
       count(best) FILTER (held IS NULL) AS inserted,
       count(*) FILTER (best > held) AS updated,
       count(*) FILTER (best < held) AS stale,
       (sum(inserted) OVER (ORDER BY run_no))::BIGINT AS stored_rows,
       max(max(update_ts)) OVER (ORDER BY run_no) AS last_ts
FROM (VALUES (1), (2), (3), (4)) AS runs(run_no) LEFT JOIN run_keys USING (run_no)
GROUP BY run_no

WITH received AS (
    SELECT coalesce(shard_key, '') AS shard_key, fetched_at::DATE AS fetch_date, fetched_at, update_ts, object_id
    FROM order_docs
)
SELECT shard_key, fetch_date, count(*) AS row_count,
       count(*) FILTER (fetched_at > update_ts + INTERVAL 1 HOUR) AS late_rows,
       max(mark).ts AS last_ts, max(mark).object_id AS last_key
FROM (
    SELECT *, max({'ts': update_ts, 'object_id': object_id}) FILTER (update_ts IS NOT NULL)
                  OVER (PARTITION BY shard_key ORDER BY fetch_date) AS mark
    FROM received
)
GROUP BY shard_key, fetch_date

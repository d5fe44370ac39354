SELECT collection,
       count(arrival_id) AS rows_read,
       count(arrival_id) FILTER (update_ts IS NULL OR update_ts <= TIMESTAMP '2022-01-01') AS rows_skipped,
       count(*) FILTER (update_ts > TIMESTAMP '2022-01-01' AND doc IS NULL) AS rows_rejected,
       count(DISTINCT object_id) FILTER (is_taken) AS rows_staged,
       coalesce(max(update_ts) FILTER (is_taken), TIMESTAMP '2022-01-01') AS last_ts,
       last(object_id ORDER BY update_ts, object_id) FILTER (is_taken) AS last_key
FROM (VALUES ('restaurants'), ('users'), ('orders')) AS collections(collection)
LEFT JOIN {{staged_arrivals}} ON source = collection
GROUP BY collection

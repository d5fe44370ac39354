SELECT endpoint,
       count(arrival_id) AS rows_read,
       count(*) FILTER (NOT is_taken) AS rows_refused,
       count(DISTINCT object_id) FILTER (is_taken) AS rows_staged,
       max(update_ts) FILTER (is_taken AND endpoint = 'deliveries') AS last_ts
FROM (VALUES ('couriers'), ('restaurants'), ('deliveries')) AS endpoints(endpoint)
LEFT JOIN {{staged_arrivals}} ON source = 'api_' || endpoint
GROUP BY endpoint

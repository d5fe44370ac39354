SELECT object_id, row_number() OVER (ORDER BY load_no, arrival_id) AS id, load_no
FROM (
    SELECT DISTINCT ON (object_id) object_id, arrival_id, CASE WHEN fetched_at < DATE '2024-02-01' THEN 1
           ELSE 2 END AS load_no
    FROM order_docs ORDER BY load_no, arrival_id
)

SELECT 'ranks' AS source_table, count(*) AS rows_read,
       count(*) FILTER (bonus_percent < 0 OR length(name) > 2048) AS rows_rejected,
       rows_read - rows_rejected AS rows_staged, coalesce(max(id), -1) AS last_id
FROM bonus_ranks WHERE id >= 0
UNION ALL SELECT 'users', count(*), 0, count(DISTINCT id), coalesce(max(id), -1) FROM bonus_users WHERE id >= 0
UNION ALL SELECT 'outbox', count(*), 0, count(DISTINCT id), coalesce(max(id), -1) FROM bonus_outbox WHERE id >= 0

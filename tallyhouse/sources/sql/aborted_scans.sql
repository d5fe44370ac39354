SELECT endpoint, scan_id, page_offset AS stopped_at, state AS cause, http_status
FROM {{walked_pages}} WHERE state NOT IN ('records', 'end')

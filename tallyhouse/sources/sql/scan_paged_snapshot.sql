SELECT endpoint, scan_id, page_offset, item_no, doc ->> '_id' AS object_id, doc ->> 'name' AS name
FROM page_records
WHERE endpoint IN ('couriers', 'restaurants')
    AND response_id IN (SELECT response_id FROM {{walked_pages}} WHERE is_complete)

-- Follows every scan page by page. Its last row tells how it ended.
WITH RECURSIVE answers AS (
    SELECT DISTINCT ON (endpoint, scan_id, page_offset) endpoint, scan_id, page_offset, response_id, http_status,
           CASE WHEN http_status >= 400 THEN 'http_error' WHEN records IS NULL THEN 'not_an_array'
                WHEN len(records) = 0 THEN 'end' ELSE 'records' END AS state
    FROM page_rows ORDER BY response_id DESC
),
walk AS (
    SELECT DISTINCT endpoint, scan_id, -50::BIGINT AS page_offset, NULL::BIGINT AS response_id,
           NULL::INT AS http_status, 'records' AS state
    FROM answers
    UNION ALL
    SELECT walk.endpoint, walk.scan_id, walk.page_offset + 50, answers.response_id, answers.http_status,
           coalesce(answers.state, 'missing_page')
    FROM walk LEFT JOIN answers
      ON answers.endpoint = walk.endpoint AND answers.scan_id = walk.scan_id
          AND answers.page_offset = walk.page_offset + 50
    WHERE walk.state = 'records'
)
SELECT *, bool_or(state = 'end') OVER (PARTITION BY endpoint, scan_id) AS is_complete FROM walk

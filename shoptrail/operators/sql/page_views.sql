-- uses: actions
SELECT session_id, page_id, time, row_number() OVER (PARTITION BY session_id ORDER BY time, page_id) AS place
FROM actions
WHERE session_id IS NOT NULL AND page_id IS NOT NULL AND time IS NOT NULL

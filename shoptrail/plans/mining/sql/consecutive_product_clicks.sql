-- uses: actions
SELECT lag(click_product_id) OVER (PARTITION BY session_id ORDER BY time, click_product_id) AS previous_product_id,
  click_product_id AS product_id
FROM actions
WHERE session_id IS NOT NULL AND time IS NOT NULL AND click_product_id IS NOT NULL

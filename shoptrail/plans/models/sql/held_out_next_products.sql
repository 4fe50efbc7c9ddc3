-- uses: actions
WITH clicks AS (
  SELECT DISTINCT session_id, time AS click_time, click_product_id AS product_id
  FROM actions
  WHERE click_product_id IS NOT NULL AND time >= '2024-03-11'
)
SELECT own.*, first(later.product_id ORDER BY later.click_time, later.product_id) AS next_product_id
FROM clicks own JOIN clicks later
  ON later.session_id = own.session_id AND later.click_time > own.click_time AND later.product_id <> own.product_id
GROUP BY ALL

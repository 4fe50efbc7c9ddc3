-- uses: actions
WITH homes AS (
  SELECT click_product_id AS product_id, click_category_id AS category_id
  FROM actions
  WHERE click_product_id IS NOT NULL AND is_click
  GROUP BY click_product_id, click_category_id
  QUALIFY row_number() OVER (PARTITION BY click_product_id ORDER BY count(*) DESC, click_category_id) = 1
), product_mentions AS (
  SELECT click_product_id AS product_id, 'click' AS kind FROM actions
  UNION ALL SELECT unnest(order_product_list), 'order' FROM actions
  UNION ALL SELECT unnest(pay_product_list), 'pay' FROM actions
)
SELECT category_id, product_id, count(*) FILTER (kind = 'click') AS click_count,
  count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count,
  (row_number() OVER (
    PARTITION BY category_id ORDER BY click_count DESC, order_count DESC, pay_count DESC, product_id
  ))::INT AS product_rank
FROM product_mentions JOIN homes USING (product_id)
GROUP BY category_id, product_id
QUALIFY product_rank <= 10

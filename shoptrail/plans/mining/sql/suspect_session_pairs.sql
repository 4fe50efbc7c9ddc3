WITH items AS (
  SELECT session_id, click_product_id, count(*) OVER (PARTITION BY session_id) AS size
  FROM user_visit_action
  WHERE session_id IS NOT NULL AND click_product_id IS NOT NULL
  GROUP BY session_id, click_product_id
  QUALIFY size >= 10
)
SELECT a.session_id AS session_a, b.session_id AS session_b, count(*) AS shared_products,
  count(*) / (a.size + b.size - count(*)) AS similarity
FROM items a JOIN items b ON a.click_product_id = b.click_product_id AND a.session_id < b.session_id
GROUP BY a.session_id, b.session_id, a.size, b.size
HAVING similarity >= 0.7

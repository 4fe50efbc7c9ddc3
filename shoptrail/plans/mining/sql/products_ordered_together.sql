-- uses: actions
WITH items AS (
  SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets
  FROM (SELECT DISTINCT session_id, unnest(order_product_list) AS product_id FROM actions WHERE session_id IS NOT NULL)
)
SELECT a.product_id, b.product_id AS other_product_id,
  (row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id))::INT AS pair_rank,
  count(*) AS together, count(*) / a.baskets AS confidence,
  count(*) / a.baskets / (b.baskets / (SELECT count(DISTINCT session_id) FROM items)) AS lift
FROM items a JOIN items b ON a.session_id = b.session_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets
HAVING count(*) >= 2
QUALIFY pair_rank <= 10

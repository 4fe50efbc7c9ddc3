-- uses: actions
WITH RECURSIVE items AS (
  SELECT DISTINCT session_id, unnest(order_category_list) AS category_id FROM actions WHERE session_id IS NOT NULL
), holders AS (
  SELECT session_id, []::BIGINT[] AS categories, count(*) OVER () AS baskets FROM items GROUP BY session_id
  UNION ALL
  SELECT session_id, list_append(categories, category_id), baskets
  FROM holders JOIN items USING (session_id)
  WHERE len(categories) = 0 OR category_id > categories[-1]
  QUALIFY count(*) OVER (PARTITION BY categories, category_id) >= greatest(10, 0.002 * baskets)
)
SELECT array_to_string(categories, ',') AS category_ids, len(categories)::INT AS set_size, count(*) AS basket_count,
  count(*) / baskets AS support
FROM holders
WHERE len(categories) > 0
GROUP BY categories, baskets

-- uses: category_ranking
WITH audiences AS (
  SELECT category_id, list_distinct(list(user_id)) AS users
  FROM category_ranking LEFT JOIN user_visit_action ON category_id = click_category_id
  WHERE category_rank <= 10
  GROUP BY ALL
)
SELECT a.category_id AS category_a, b.category_id AS category_b,
  list_unique(a.users || b.users)::BIGINT AS in_either, len(list_intersect(a.users, b.users)) AS in_both
FROM audiences a JOIN audiences b ON a.category_id < b.category_id

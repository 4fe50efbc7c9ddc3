-- uses: task_actions, category_click_counts
WITH shop AS (
  SELECT task_id, click_category_id AS category_id, count(*) / sum(count(*)) OVER (PARTITION BY task_id) AS share
  FROM task_actions
  WHERE is_click
  GROUP BY task_id, click_category_id
), compared AS (
  SELECT task_id, category_id, click_count, share * sum(click_count) OVER (PARTITION BY task_id) AS expected_clicks
  FROM category_click_counts JOIN shop USING (task_id, category_id)
)
SELECT *, (click_count - expected_clicks) / sqrt(expected_clicks) AS surprise,
  (row_number() OVER (PARTITION BY task_id ORDER BY surprise DESC, category_id))::INT AS category_rank
FROM compared
WHERE click_count > expected_clicks
QUALIFY category_rank <= 10

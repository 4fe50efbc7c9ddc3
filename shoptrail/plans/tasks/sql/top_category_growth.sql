-- uses: actions, runnable_tasks, leading_categories
WITH earlier_sessions AS (
  SELECT task_id, min(user_id) AS user_id, list(keyword) AS searched, list(click_category_id) AS clicked
  FROM actions JOIN runnable_tasks
    ON date BETWEEN (start_date - (end_date - start_date + 1)::INT)::VARCHAR AND (start_date - 1)::VARCHAR
  WHERE session_id IS NOT NULL
  GROUP BY task_id, session_id
), earlier_clicks AS (
  SELECT task_id, unnest(clicked) AS category_id
  FROM earlier_sessions JOIN user_info u USING (user_id) JOIN runnable_tasks t USING (task_id)
  WHERE (start_age + end_age IS NULL OR age BETWEEN start_age AND end_age)
    AND (professionals IS NULL OR list_contains(professionals, professional))
    AND (cities IS NULL OR list_contains(cities, city))
    AND (t.sex IS NULL OR t.sex = u.sex)
    AND (keywords IS NULL OR list_has_any(keywords, searched))
    AND (category_ids IS NULL OR list_has_any(category_ids, clicked))
)
SELECT task_id, category_id, category_rank, click_count, count(e.category_id) AS clicks_before,
  click_count / nullif(clicks_before, 0) - 1 AS growth
FROM leading_categories LEFT JOIN earlier_clicks e USING (task_id, category_id)
GROUP BY task_id, category_id, category_rank, click_count

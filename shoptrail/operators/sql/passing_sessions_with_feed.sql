-- uses: task_actions_with_feed, runnable_tasks
SELECT task_id, session_id
FROM (
  SELECT task_id, session_id, min(user_id) AS user_id,
    list_distinct(list(keyword)) AS searched, list_distinct(list(click_category_id)) AS clicked
  FROM task_actions_with_feed
  GROUP BY ALL
) JOIN user_info u USING (user_id) JOIN runnable_tasks t USING (task_id)
WHERE (start_age + end_age IS NULL OR age BETWEEN start_age AND end_age)
  AND (professionals IS NULL OR list_contains(professionals, professional))
  AND (cities IS NULL OR list_contains(cities, city))
  AND (t.sex IS NULL OR t.sex = u.sex)
  AND (keywords IS NULL OR list_has_any(keywords, searched))
  AND (category_ids IS NULL OR list_has_any(category_ids, clicked))

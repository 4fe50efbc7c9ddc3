-- uses: passing_actions, leading_categories
SELECT c.task_id, category_id, session_id, count(*) AS click_count
FROM passing_actions a JOIN leading_categories c ON a.task_id = c.task_id AND click_category_id = category_id
GROUP BY ALL

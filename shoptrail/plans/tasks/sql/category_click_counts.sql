-- uses: passing_actions
SELECT task_id, click_category_id AS category_id, count(*) AS click_count
FROM passing_actions
WHERE is_click
GROUP BY ALL

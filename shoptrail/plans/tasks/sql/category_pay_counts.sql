-- uses: passing_actions
SELECT task_id, category_id, count(*) AS pay_count
FROM (SELECT task_id, unnest(pay_category_list) AS category_id FROM passing_actions)
GROUP BY ALL

-- uses: passing_actions
SELECT task_id, category_id, count(*) AS order_count
FROM (SELECT task_id, unnest(order_category_list) AS category_id FROM passing_actions)
GROUP BY ALL

-- uses: passing_actions, default_task
SELECT task_id, date AS log_date, user_id, session_id, page_id, action_time, search_keyword, click_category_id,
  click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids
FROM passing_actions SEMI JOIN default_task USING (task_id)

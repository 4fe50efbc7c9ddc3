-- uses: leading_categories, leading_sessions
SELECT task_id, category_rank, category_id, c.click_count, order_count, pay_count,
  coalesce(session_rank, 0) AS session_rank, session_id, coalesce(s.click_count, 0) AS session_clicks
FROM leading_categories c LEFT JOIN leading_sessions s USING (task_id, category_id)

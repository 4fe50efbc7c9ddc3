-- uses: log_and_feed, final_account_states
SELECT date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id,
  order_category_ids, order_product_ids, pay_category_ids, pay_product_ids
FROM log_and_feed LEFT JOIN final_account_states USING (user_id)
QUALIFY (closed OR (user_id IS NULL AND session_id IS NOT NULL AND bool_or(closed) OVER (PARTITION BY session_id))) IS NOT TRUE

-- uses: actions
SELECT log_date, user_id, session_id, page_id, time AS action_time, keyword AS search_keyword, click_category_id,
  click_product_id, nullif(order_category_list, []) AS order_category_ids,
  nullif(order_product_list, []) AS order_product_ids, nullif(pay_category_list, []) AS pay_category_ids,
  nullif(pay_product_list, []) AS pay_product_ids
FROM actions

-- uses: actions
SELECT log_date, count(*) AS row_count, count(*) FILTER (session_id IS NULL) AS no_session,
  count(*) FILTER (user_id IS NULL) AS no_user,
  count(user_id) FILTER (user_id NOT IN (SELECT user_id FROM user_info)) AS unknown_user,
  count(*) FILTER (time IS NULL) AS bad_time, count(*) FILTER (time::DATE < log_date) AS late_rows,
  count(*) FILTER (
    len(string_split(nullif(order_category_ids, ''), ',')) > len(order_category_list)
    OR len(string_split(nullif(order_product_ids, ''), ',')) > len(order_product_list)
    OR len(string_split(nullif(pay_category_ids, ''), ',')) > len(pay_category_list)
    OR len(string_split(nullif(pay_product_ids, ''), ',')) > len(pay_product_list)
  ) AS bad_lists,
  count(*) FILTER (is_search::INT + is_click::INT + is_order::INT + is_payment::INT > 1) AS several_kinds,
  count(*) - count(DISTINCT (date, user_id, session_id, page_id, action_time, search_keyword, click_category_id,
    click_product_id, order_category_ids, order_product_ids, pay_category_ids, pay_product_ids)) AS repeated_rows
FROM actions
GROUP BY log_date

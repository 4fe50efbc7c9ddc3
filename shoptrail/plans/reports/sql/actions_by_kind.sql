-- uses: actions
SELECT unnest(list_where(['search', 'click', 'order', 'pay'], [is_search, is_click, is_order, is_payment])) AS kind,
  date, user_id, session_id, page_id, action_time, search_keyword, click_category_id, click_product_id,
  order_category_ids, order_product_ids, pay_category_ids, pay_product_ids
FROM actions

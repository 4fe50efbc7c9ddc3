-- uses: feed_messages
-- The rows of the log and the feed with their text fields read. Only feed rows have a message_id.
WITH raw AS (
  SELECT * FROM user_visit_action
  UNION ALL BY NAME
  SELECT * EXCLUDE (status) FROM feed_messages WHERE status = 'ok'
), typed AS (
  SELECT *,
    CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d') AND date >= '0001'
      THEN try_cast(date AS DATE) END AS log_date,
    CASE WHEN regexp_full_match(action_time, '\d{4}-\d\d-\d\d ([01]?\d|2[0-3]):[0-5]\d:[0-5]\d')
      AND action_time >= '0001' THEN try_cast(action_time AS TIMESTAMP) END AS time,
    nullif(search_keyword, '') AS keyword,
    [token::BIGINT FOR token IN string_split(coalesce(COLUMNS('^(.*)_ids$'), ''), ',')
      IF regexp_full_match(token, '-?[0-9]+') AND try_cast(token AS BIGINT) IS NOT NULL] AS '\1_list'
  FROM raw
)
SELECT *,
  keyword IS NOT NULL AS is_search,
  click_category_id IS NOT NULL AS is_click,
  len(order_category_list) > 0 AS is_order,
  len(pay_category_list) > 0 AS is_payment,
  [{category_id: id, kind: 'click'} FOR id IN [click_category_id] IF id IS NOT NULL]
    || [{category_id: id, kind: 'order'} FOR id IN order_category_list]
    || [{category_id: id, kind: 'pay'} FOR id IN pay_category_list] AS mentioned
FROM typed

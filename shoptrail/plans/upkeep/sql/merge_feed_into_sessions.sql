-- uses: log_and_feed
SELECT session_id, min(user_id) AS user_id, min(time) AS start_time, max(time) AS end_time,
  date_diff('second', min(time), max(time)) AS visit_length, count(*) AS step_length,
  count(message_id) AS feed_steps, list_sort(list_distinct(list(keyword))) AS search_keywords,
  list_sort(list_distinct(list(click_category_id))) AS click_category_ids
FROM log_and_feed
WHERE session_id IS NOT NULL
GROUP BY session_id

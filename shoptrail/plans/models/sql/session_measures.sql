-- uses: actions
SELECT session_id, date_diff('second', min(time), max(time)) AS visit_length, count(*) AS step_length,
  count(keyword) AS searches, count(click_category_id) AS clicks, count(*) FILTER (is_order) AS orders,
  count(*) FILTER (is_payment) AS payments
FROM actions
WHERE session_id IS NOT NULL
GROUP BY session_id
HAVING count(time) > 0

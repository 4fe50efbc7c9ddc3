-- uses: actions
WITH timed AS (
  SELECT * FROM actions WHERE session_id IS NOT NULL AND time IS NOT NULL
), credited AS (
  SELECT winner AS search_keyword, count(*) FILTER (is_click) AS clicks, count(*) FILTER (is_order) AS orders,
    count(*) FILTER (is_payment) AS payments
  FROM timed a
  ASOF JOIN (SELECT session_id, time, min(keyword) AS winner FROM timed WHERE is_search GROUP BY ALL) s
    ON a.session_id = s.session_id AND a.time >= s.time
  GROUP BY winner
)
SELECT searches.*, coalesce(clicks, 0) AS click_actions, coalesce(orders, 0) AS order_actions,
  coalesce(payments, 0) AS pay_actions
FROM (
  SELECT search_keyword, count(*) AS search_count, count(DISTINCT session_id) AS session_count
  FROM timed WHERE is_search GROUP BY ALL
) searches LEFT JOIN credited USING (search_keyword)

-- uses: log_and_feed
SELECT log_date, category_id, count(*) FILTER (kind = 'click') AS click_count,
  count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count,
  (sum(click_count) OVER to_date)::BIGINT AS clicks_to_date, (sum(order_count) OVER to_date)::BIGINT AS orders_to_date,
  (sum(pay_count) OVER to_date)::BIGINT AS pays_to_date
FROM (SELECT log_date, unnest(mentioned, recursive := true) FROM log_and_feed WHERE log_date IS NOT NULL)
GROUP BY log_date, category_id
WINDOW to_date AS (PARTITION BY category_id ORDER BY log_date)

-- uses: actions
WITH timed AS (
  SELECT * FROM actions WHERE user_id IS NOT NULL AND time IS NOT NULL
)
SELECT user_id, product_id, order_time, min(pay_time) FILTER (pay_time > deadline) AS paid_later_at,
  deadline > (SELECT max(time) FROM actions) AS still_open
FROM (
  SELECT DISTINCT user_id, unnest(order_product_list) AS product_id, time AS order_time,
    time + INTERVAL 86400 SECOND AS deadline
  FROM timed
)
LEFT JOIN (SELECT user_id, unnest(pay_product_list) AS product_id, time AS pay_time FROM timed)
USING (user_id, product_id)
GROUP BY user_id, product_id, order_time, deadline
HAVING count(*) FILTER (pay_time BETWEEN order_time AND deadline) = 0

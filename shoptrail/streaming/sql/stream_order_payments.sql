-- uses: on_time_actions
SELECT message_id, product_id, session_id, order_time,
  min(paid_at) FILTER (date_diff('second', order_time, paid_at) BETWEEN 0 AND 1800) AS pay_time
FROM (SELECT message_id, unnest(order_product_list) AS product_id, session_id, time AS order_time FROM on_time_actions)
LEFT JOIN (SELECT unnest(pay_product_list) AS product_id, session_id, time AS paid_at FROM on_time_actions)
USING (session_id, product_id)
WHERE session_id IS NOT NULL
GROUP BY ALL

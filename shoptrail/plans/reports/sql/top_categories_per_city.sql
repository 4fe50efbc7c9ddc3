-- uses: mentions, sessions_with_users
SELECT city, category_id, count(*) FILTER (kind = 'click') AS click_count,
  count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count,
  (row_number() OVER (
    PARTITION BY city ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
  ))::INT AS category_rank
FROM mentions JOIN sessions_with_users USING (session_id)
WHERE city IS NOT NULL
GROUP BY city, category_id
QUALIFY category_rank <= 10

-- uses: mentions
SELECT category_id, count(*) FILTER (kind = 'click') AS click_count,
  count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count,
  (row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id))::INT AS category_rank
FROM mentions
GROUP BY category_id

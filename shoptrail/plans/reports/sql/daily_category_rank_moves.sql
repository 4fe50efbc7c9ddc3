-- uses: mentions
WITH ranked AS (
  SELECT log_date, category_id, count(*) FILTER (kind = 'click') AS click_count,
    count(*) FILTER (kind = 'order') AS order_count, count(*) FILTER (kind = 'pay') AS pay_count,
    (row_number() OVER (
      PARTITION BY log_date ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
    ))::INT AS category_rank
  FROM mentions
  WHERE log_date IS NOT NULL
  GROUP BY log_date, category_id
)
SELECT today.*, earlier.category_rank AS previous_rank, earlier.category_rank - today.category_rank AS places_gained
FROM ranked today
LEFT JOIN ranked earlier ON earlier.category_id = today.category_id AND earlier.log_date = today.log_date - 1
WHERE today.category_rank <= 10

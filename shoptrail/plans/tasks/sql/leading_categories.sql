-- uses: category_metrics
SELECT *, (row_number() OVER (
    PARTITION BY task_id ORDER BY click_count DESC, order_count DESC, pay_count DESC, category_id
  ))::INT AS category_rank
FROM category_metrics
QUALIFY category_rank <= 10

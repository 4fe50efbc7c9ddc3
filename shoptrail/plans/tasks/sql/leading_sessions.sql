-- uses: top_category_session_clicks
SELECT *,
  (row_number() OVER (PARTITION BY task_id, category_id ORDER BY click_count DESC, session_id))::INT AS session_rank
FROM top_category_session_clicks
QUALIFY session_rank <= 10

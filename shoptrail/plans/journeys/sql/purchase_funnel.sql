-- uses: runnable_tasks, passing_actions
WITH searching AS (
  SELECT task_id, session_id, time, is_click, is_order, is_payment,
    min(time) FILTER (is_search) OVER (PARTITION BY task_id, session_id) AS searched_at
  FROM passing_actions
), clicking AS (
  SELECT *, min(time) FILTER (is_click AND time >= searched_at) OVER (PARTITION BY task_id, session_id) AS clicked_at
  FROM searching
), ordering AS (
  SELECT *, min(time) FILTER (is_order AND time >= clicked_at) OVER (PARTITION BY task_id, session_id) AS ordered_at
  FROM clicking
)
SELECT task_id, count(DISTINCT session_id) AS session_count,
  count(DISTINCT session_id) FILTER (searched_at IS NOT NULL) AS searched,
  count(DISTINCT session_id) FILTER (clicked_at IS NOT NULL) AS clicked,
  count(DISTINCT session_id) FILTER (ordered_at IS NOT NULL) AS ordered,
  count(DISTINCT session_id) FILTER (is_payment AND time >= ordered_at) AS paid
FROM runnable_tasks LEFT JOIN ordering USING (task_id)
GROUP BY task_id

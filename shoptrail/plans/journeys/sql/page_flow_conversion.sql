-- uses: runnable_tasks, passing_actions
WITH steps AS (
  SELECT task_id, generate_subscripts(page_flow, 1)::INT AS step_no, unnest(page_flow) AS page_id, page_flow
  FROM runnable_tasks
), paths AS (
  SELECT task_id, ',' || string_agg(page_id, ',' ORDER BY time, page_id) || ',' AS path
  FROM passing_actions SEMI JOIN steps USING (task_id)
  WHERE time IS NOT NULL AND page_id IS NOT NULL
  GROUP BY task_id, session_id
)
SELECT task_id, step_no, page_id,
  count(*) FILTER (contains(path, ',' || array_to_string(page_flow[:step_no], ',') || ',')) AS session_count,
  session_count / nullif(lag(session_count) OVER (PARTITION BY task_id ORDER BY step_no), 0) AS conversion
FROM steps LEFT JOIN paths USING (task_id)
GROUP BY task_id, step_no, page_id

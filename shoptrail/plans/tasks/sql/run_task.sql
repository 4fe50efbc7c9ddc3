-- uses: task_figures, default_task, top_session_actions, stored_details
SELECT *,
  (SELECT count(*) FROM top_session_actions r WHERE r.task_id = t.task_id) AS top_detail_rows,
  (SELECT count(*) FROM stored_details r WHERE r.task_id = t.task_id) AS detail_rows
FROM task_figures t SEMI JOIN default_task USING (task_id)

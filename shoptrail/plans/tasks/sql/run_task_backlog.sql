-- uses: task_figures
SELECT task_id, if(session_count IS NULL, 'rejected', 'done') AS outcome, task_figures.* EXCLUDE (task_id)
FROM task LEFT JOIN task_figures USING (task_id)

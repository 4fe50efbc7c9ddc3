-- uses: leading_sessions, default_task
SELECT * FROM leading_sessions SEMI JOIN default_task USING (task_id)

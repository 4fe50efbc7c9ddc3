-- uses: drawn_sessions, default_task
SELECT * FROM drawn_sessions SEMI JOIN default_task USING (task_id)

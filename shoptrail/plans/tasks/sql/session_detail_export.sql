-- uses: top_session_actions, default_task
SELECT * FROM top_session_actions SEMI JOIN default_task USING (task_id)

-- uses: task_actions, passing_sessions
SELECT * FROM task_actions SEMI JOIN passing_sessions USING (task_id, session_id)

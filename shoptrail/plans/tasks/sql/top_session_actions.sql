-- uses: passing_detail, leading_sessions
SELECT * FROM passing_detail SEMI JOIN leading_sessions USING (task_id, session_id)

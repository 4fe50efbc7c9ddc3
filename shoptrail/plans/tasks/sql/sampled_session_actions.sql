-- uses: passing_detail, drawn_sessions
SELECT * FROM passing_detail SEMI JOIN drawn_sessions USING (task_id, session_id)

-- uses: passing_detail, leading_sessions, drawn_sessions
SELECT * FROM passing_detail
SEMI JOIN (SELECT task_id, session_id FROM leading_sessions UNION SELECT task_id, session_id FROM drawn_sessions)
USING (task_id, session_id)

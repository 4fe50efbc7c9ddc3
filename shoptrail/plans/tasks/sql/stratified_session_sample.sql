-- uses: drawn_sessions
SELECT task_id, session_id FROM drawn_sessions

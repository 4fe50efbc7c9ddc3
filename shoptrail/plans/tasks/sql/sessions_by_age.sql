-- uses: known_sessions
SELECT task_id, session_id, user_id, visit_length, step_length FROM known_sessions WHERE by_age

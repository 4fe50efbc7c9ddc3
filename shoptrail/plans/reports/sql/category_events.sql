-- uses: mentions
SELECT session_id, user_id, time AS action_time, kind, category_id FROM mentions

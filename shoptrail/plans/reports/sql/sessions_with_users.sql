-- uses: sessions
SELECT session_id, user_id, start_time, visit_length, step_length, age, professional, city, sex
FROM sessions JOIN user_info USING (user_id)

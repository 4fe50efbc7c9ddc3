-- uses: drawn_sessions
SELECT * EXCLUDE (start_hour, draw_no) FROM drawn_sessions
